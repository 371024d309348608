WITH registered AS (
    SELECT app_id, min(changed_at)::DATE AS last_updated, 'UNKNOWN' AS owner, 'UNKNOWN' AS department, true AS is_new
    FROM app_updates ANTI JOIN current_apps USING (app_id)
    WHERE source_system = 'application_inventory' AND app_id NOT IN $null_tokens
    GROUP BY app_id),
held AS (
    SELECT * FROM (SELECT *, false AS is_new FROM current_apps UNION ALL BY NAME SELECT * FROM registered)
    UNPIVOT INCLUDE NULLS (old_value FOR field_name IN (
        app_name, owner, department, sub_department, environment, data_sensitivity, business_critical, region))),
offered AS (
    SELECT app_id, field_name, first(value ORDER BY NOT is_own, changed_at, update_id) AS offer
    FROM (
        SELECT *, source_system = coalesce(authoritative_source, 'application_inventory') AS is_own
        FROM supplied_app_values LEFT JOIN field_rules USING (field_name))
    WHERE is_own OR source_system = fallback_source
    GROUP BY app_id, field_name),
merged AS (
    SELECT *, coalesce(nullif(old_value, 'UNKNOWN'), offer, old_value) AS value
    FROM held LEFT JOIN offered USING (app_id, field_name))
SELECT app_id,
    max(value) FILTER (field_name = 'app_name') AS app_name,
    max(value) FILTER (field_name = 'owner') AS owner,
    max(value) FILTER (field_name = 'department') AS department,
    max(value) FILTER (field_name = 'sub_department') AS sub_department,
    max(value) FILTER (field_name = 'environment') AS environment,
    max(value) FILTER (field_name = 'data_sensitivity') AS data_sensitivity,
    coalesce(max(value) FILTER (field_name = 'business_critical'), 'No') AS business_critical,
    max(value) FILTER (field_name = 'region') AS region,
    last_updated,
    CASE WHEN is_new THEN 'inserted' WHEN bool_or(value IS DISTINCT FROM old_value) THEN 'filled'
        ELSE 'unchanged' END AS merge_result
FROM merged GROUP BY app_id, last_updated, is_new
