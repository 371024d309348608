SELECT app_id, iam_product_id, bare AS environment, count(*) AS connections,
    count(*) FILTER (upper(connection_status) = 'ACTIVE') AS active_connections
FROM clean_connections
JOIN (SELECT app_id, trim(environment, $white_space) AS bare FROM current_apps) USING (app_id)
JOIN iam_products ON product_id = iam_product_id
WHERE NOT list_contains(supported_environments, bare)
GROUP BY ALL
