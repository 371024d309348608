WITH grid AS (SELECT *, unnest(['HIGH', 'MEDIUM', 'LOW']) AS data_sensitivity FROM iam_products),
links AS (
    SELECT app_id, iam_product_id AS product_id, bool_or(upper(connection_status) = 'ACTIVE') AS is_active
    FROM clean_connections GROUP BY ALL)
SELECT product_id, data_sensitivity,
    coalesce(list_contains(required_for_sensitivity, data_sensitivity), false) AS is_required,
    count(app_id) AS total_apps, count(is_active) AS connected_apps, count(*) FILTER (is_active) AS active_apps,
    100.0::DOUBLE * active_apps / nullif(total_apps, 0) AS active_pct
FROM grid LEFT JOIN current_apps USING (data_sensitivity) LEFT JOIN links USING (app_id, product_id)
GROUP BY product_id, data_sensitivity, is_required
