-- Everybody with themselves and each known person above them, once, and the steps it takes to get there.
WITH RECURSIVE line (email, above, hops, passed) AS (
    SELECT email, email, 0, [email] FROM staff_directory
    UNION ALL
    SELECT line.email, manager.email, hops + 1, list_append(passed, manager.email)
    FROM line
    JOIN staff_directory AS person ON person.email = above
    JOIN staff_directory AS manager ON manager.email = person.manager_email
    WHERE NOT list_contains(passed, manager.email))
SELECT email, above, hops FROM line
