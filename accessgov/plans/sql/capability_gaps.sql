WITH offers AS (SELECT product_id, required_for_sensitivity, unnest(coverage) AS capability FROM iam_products),
needs AS (
    SELECT DISTINCT app_id, capability
    FROM current_apps JOIN offers ON list_contains(required_for_sensitivity, data_sensitivity)
    WHERE capability IS NOT NULL),
given AS (
    SELECT DISTINCT app_id, capability, true AS is_given
    FROM clean_connections JOIN offers ON product_id = iam_product_id
    WHERE upper(connection_status) = 'ACTIVE')
SELECT app_id, count(*)::INTEGER AS needed_count,
    list(capability ORDER BY capability) FILTER (is_given IS NULL) AS missing_capabilities
FROM needs LEFT JOIN given USING (app_id, capability)
GROUP BY app_id
HAVING count(is_given) < count(*)
