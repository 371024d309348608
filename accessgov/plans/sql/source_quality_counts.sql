SELECT (SELECT count(*) FROM app_inventory) AS app_rows,
    (SELECT count(*) FROM iam_products) AS product_rows,
    count(*) AS connection_rows,
    (SELECT count(*) FROM clean_apps WHERE owner = 'UNKNOWN') AS unknown_owners,
    count(*) FILTER (connection_status = 'UNDOCUMENTED') AS undocumented,
    count(*) FILTER (is_stale) AS stale,
    (SELECT count(*) FROM master_map) AS map_rows,
    (SELECT count(DISTINCT m.app_id) FROM master_map AS m) AS mapped_apps
FROM clean_connections
