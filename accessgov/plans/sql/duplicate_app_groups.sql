-- Compares every two names of a department.
WITH RECURSIVE named AS (
    SELECT app_id, app_name, department, lower(regexp_replace(app_name, '[^A-Za-z0-9]', '', 'g')) AS plain
    FROM current_apps WHERE length(plain) >= 8),
alike AS MATERIALIZED (
    SELECT x.app_id, y.app_id AS other
    FROM named AS x JOIN named AS y USING (department)
    WHERE CASE WHEN x.app_id <> y.app_id AND abs(length(x.plain) - length(y.plain)) <= 1
        THEN levenshtein(x.plain, y.plain) <= 1 END),
chained (app_id, other) AS (
    SELECT app_id, other FROM alike
    UNION
    SELECT chained.app_id, alike.other FROM chained JOIN alike ON alike.app_id = chained.other)
SELECT app_id, app_name, min(other) AS group_id, count(*) AS group_size
FROM named JOIN chained USING (app_id) GROUP BY app_id, app_name
