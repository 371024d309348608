SELECT connection_id, app_id, iam_product_id, days_since_review,
    coalesce(review_cycle_days, 180) AS cycle_days,
    coalesce(days_since_review > cycle_days, false) AS stale_by_cycle,
    is_stale AS stale_by_default,
    last_reviewed + cycle_days AS review_due
FROM clean_connections LEFT JOIN iam_products ON product_id = iam_product_id
