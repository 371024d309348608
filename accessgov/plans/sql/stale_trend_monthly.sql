WITH standing AS (
    SELECT month_end, app_id, month_end - completed_at::DATE > 180 AS is_stale
    FROM (SELECT last_day(DATE '2024-03-01' + to_months(unnest(range(24))::INTEGER)) AS month_end)
    JOIN access_reviews ON completed_at::DATE <= month_end AND connection_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month_end, connection_id ORDER BY completed_at DESC, review_id DESC) = 1)
SELECT month_end, department, count(*) AS connections, count(*) FILTER (is_stale) AS stale,
    100.0::DOUBLE * stale / connections AS stale_pct
FROM standing LEFT JOIN current_apps USING (app_id)
GROUP BY month_end, department
