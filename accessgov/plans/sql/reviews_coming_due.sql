SELECT *, (sum(connections) OVER (PARTITION BY department ORDER BY week_start))::BIGINT AS cumulative_connections
FROM (
    SELECT department, date_trunc('week', last_reviewed + 181)::DATE AS week_start, count(*) AS connections,
        count(*) FILTER (risk_range = 'HIGH') AS high_risk
    FROM master_map WHERE last_reviewed IS NOT NULL AND NOT is_stale GROUP BY ALL)
