WITH deliveries AS (
    SELECT 'app_updates' AS source_table, update_id, source_system, changed_at, arrived_at FROM app_updates
    UNION ALL
    SELECT 'connection_updates', update_id, source_system, changed_at, arrived_at FROM connection_updates)
SELECT source_table, source_system, arrived_at::DATE AS arrival_date,
    count(DISTINCT update_id) AS updates, count(*) - updates AS redeliveries,
    count(DISTINCT update_id) FILTER (arrived_at > changed_at + INTERVAL 1 HOUR) AS late,
    count(DISTINCT update_id) FILTER (arrived_at < changed_at) AS early,
    max(epoch_us(arrived_at) - epoch_us(changed_at)) / 3600e6 AS max_lag_hours
FROM deliveries
GROUP BY source_table, source_system, arrival_date
