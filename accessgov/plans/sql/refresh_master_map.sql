-- The map rebuilt from the merged log, four weeks on.
WITH clean_apps AS (SELECT * FROM current_apps),
dated_connections AS (SELECT *, DATE '2026-04-06' AS as_of FROM merge_connection_log),
clean_connections AS $review_ages
SELECT * FROM $master_map
