SELECT department, date_trunc('month', completed_at)::DATE AS review_month, count(*) AS reviews,
    count(*) FILTER (delay <= 24) AS in_time, count(*) FILTER (delay > 24) AS late,
    count(*) FILTER (delay IS NULL) AS unrecorded, avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM (SELECT DISTINCT *, (epoch_us(recorded_at) - epoch_us(completed_at)) / 3600e6 AS delay FROM access_reviews)
LEFT JOIN current_apps USING (app_id)
GROUP BY ALL
