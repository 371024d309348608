-- The least age that at least the given share of the group's ages do not exceed.
SELECT department, risk_range, count(*) AS connections,
    min(age) FILTER (reached >= 0.5) AS p50_days,
    min(age) FILTER (reached >= 0.9) AS p90_days,
    min(age) FILTER (reached >= 0.99) AS p99_days
FROM (
    SELECT department, risk_range, days_since_review AS age,
        cume_dist() OVER (PARTITION BY department, risk_range ORDER BY days_since_review) AS reached
    FROM master_map WHERE days_since_review IS NOT NULL)
GROUP BY department, risk_range
