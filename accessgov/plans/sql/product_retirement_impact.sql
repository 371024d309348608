WITH offers AS (SELECT product_id, required_for_sensitivity, unnest(coverage) AS capability FROM iam_products),
needs AS (
    SELECT DISTINCT app_id, capability
    FROM current_apps JOIN offers ON list_contains(required_for_sensitivity, data_sensitivity)),
uses AS (
    SELECT DISTINCT app_id, product_id
    FROM clean_connections JOIN current_apps USING (app_id) JOIN iam_products ON product_id = iam_product_id
    WHERE upper(connection_status) = 'ACTIVE'),
held AS (SELECT app_id, count(*) AS products FROM uses GROUP BY app_id),
only_source AS (
    SELECT app_id, capability, min(product_id) AS product_id
    FROM uses JOIN offers USING (product_id) JOIN needs USING (app_id, capability)
    GROUP BY app_id, capability
    HAVING count(DISTINCT product_id) = 1)
SELECT product_id, count(DISTINCT app_id) AS active_apps,
    count(DISTINCT app_id) FILTER (products = 1) AS sole_product_apps,
    count(DISTINCT app_id) FILTER (capability IS NOT NULL) AS exposed_apps, count(capability) AS lost_capabilities
FROM iam_products
LEFT JOIN uses USING (product_id) LEFT JOIN held USING (app_id) LEFT JOIN only_source USING (app_id, product_id)
GROUP BY product_id
