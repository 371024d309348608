-- The most recently reviewed row of each connection.
SELECT * EXCLUDE (copies), (sum(copies) OVER same_id)::BIGINT AS row_count, count(*) OVER same_id AS versions
FROM (SELECT *, count(*) AS copies FROM standardised_connections WHERE connection_id IS NOT NULL GROUP BY ALL)
WINDOW same_id AS (PARTITION BY connection_id)
QUALIFY row_number() OVER (
    PARTITION BY connection_id
    ORDER BY last_reviewed DESC NULLS LAST, app_id, iam_product_id, connection_status, reviewed_by, notes) = 1
