WITH pauses AS (
    SELECT iam_product_id AS product_id,
        completed_at::DATE - lag(completed_at::DATE) OVER (PARTITION BY connection_id ORDER BY completed_at, review_id)
            AS days
    FROM (SELECT DISTINCT * FROM access_reviews WHERE connection_id IS NOT NULL))
SELECT product_id, cycle_days, count(days) AS intervals, count(*) FILTER (days > cycle_days) AS late_intervals,
    avg(days) AS mean_days, max(days)::INTEGER AS max_days
FROM (SELECT product_id, coalesce(review_cycle_days, 180) AS cycle_days FROM iam_products)
LEFT JOIN pauses USING (product_id)
GROUP BY product_id, cycle_days
