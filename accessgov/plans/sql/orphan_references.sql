WITH known AS (
    SELECT 'app' AS id_kind, app_id AS id FROM clean_apps UNION SELECT 'product', product_id FROM iam_products),
used AS (
    SELECT 'app' AS id_kind, app_id AS id, connection_status FROM clean_connections
    UNION ALL
    SELECT 'product', iam_product_id, connection_status FROM clean_connections)
SELECT u.id_kind, u.id AS unknown_id, count(*) AS connections,
    count(*) FILTER (upper(connection_status) = 'ACTIVE') AS active_connections, k.id AS likely_id
FROM (SELECT * FROM used ANTI JOIN known USING (id_kind, id) WHERE id IS NOT NULL) AS u
LEFT JOIN known AS k ON k.id_kind = u.id_kind AND k.id = upper(trim(u.id, $white_space))
GROUP BY u.id_kind, u.id, k.id
