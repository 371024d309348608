-- The most recently updated row of each application.
SELECT * EXCLUDE (copies), (sum(copies) OVER same_id)::BIGINT AS row_count, count(*) OVER same_id AS versions
FROM (SELECT *, count(*) AS copies FROM clean_apps WHERE app_id IS NOT NULL GROUP BY ALL)
WINDOW same_id AS (PARTITION BY app_id)
QUALIFY row_number() OVER (
    PARTITION BY app_id
    ORDER BY last_updated DESC NULLS LAST, app_name, owner, department, sub_department, environment,
        data_sensitivity, business_critical, region) = 1
