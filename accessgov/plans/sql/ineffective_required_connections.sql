SELECT app_id, iam_product_id, tier, count(*) AS connections,
    count(*) FILTER (upper(connection_status) = 'ACTIVE') AS active_connections,
    max(last_reviewed) AS latest_review
FROM required_pairs JOIN clean_connections USING (app_id, iam_product_id)
GROUP BY app_id, iam_product_id, tier
HAVING count(*) FILTER (upper(connection_status) = 'ACTIVE' AND days_since_review BETWEEN 0 AND 180) = 0
