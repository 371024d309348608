SELECT (3 - grouping(department) - grouping(environment) - grouping(type))::INTEGER AS depth,
    department, environment, type AS product_type,
    count(*) AS connections,
    count(*) FILTER (risk_range = 'HIGH') AS high_risk,
    count(*) FILTER (risk_range = 'MEDIUM') AS medium_risk,
    count(*) FILTER (risk_range = 'LOW') AS low_risk,
    count(*) FILTER (is_stale) AS stale,
    count(DISTINCT app_id) AS apps
FROM master_map
GROUP BY ROLLUP (department, environment, type)
