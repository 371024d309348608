WITH leavers AS (SELECT email FROM staff_directory WHERE left_on <= DATE '2026-03-09'),
nearest AS (
    SELECT email, arg_min(above, hops) AS successor, min(hops) AS hops
    FROM reporting_lines WHERE above NOT IN (SELECT email FROM leavers) GROUP BY email)
SELECT app_id, email AS former_owner, successor, hops
FROM current_apps JOIN leavers ON email = lower(trim(owner, $white_space)) LEFT JOIN nearest USING (email)
