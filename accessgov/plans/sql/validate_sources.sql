-- A bad date is a filled cell that gave no date, so the two counts can simply be subtracted.
WITH inventory AS (
    SELECT count(*) AS checked_rows,
        count(*) FILTER (app_id IS NULL) AS missing_id,
        count(*) FILTER ((data_sensitivity IN ('HIGH', 'MEDIUM', 'LOW')) IS NOT TRUE) AS bad_sensitivity,
        count(*) FILTER ((environment IN ('Production', 'Development', 'Staging')) IS NOT TRUE) AS bad_environment,
        count(*) FILTER (business_critical NOT IN ('Yes', 'No')) AS bad_critical_flag,
        (SELECT count(*) FROM app_inventory AS raw WHERE raw.last_updated NOT IN $null_tokens) - count(last_updated)
            AS bad_date
    FROM clean_apps),
logged AS (
    SELECT count(*) AS checked_rows,
        count(*) FILTER (connection_id IS NULL OR app_id IS NULL OR iam_product_id IS NULL) AS missing_id,
        count(*) FILTER (upper(connection_status) NOT IN ('ACTIVE', 'PENDING', 'UNDOCUMENTED')) AS bad_status,
        (SELECT count(*) FROM connection_log AS raw WHERE raw.last_reviewed NOT IN $null_tokens) - count(last_reviewed)
            AS bad_date,
        count(*) FILTER (last_reviewed > DATE '2026-03-09') AS future_review
    FROM clean_connections)
SELECT 'app_inventory' AS source_table, name AS check_name, checked_rows, value AS failed_rows
FROM (UNPIVOT inventory ON COLUMNS(* EXCLUDE (checked_rows)))
UNION ALL
SELECT 'connection_log', name, checked_rows, value FROM (UNPIVOT logged ON COLUMNS(* EXCLUDE (checked_rows)))
