-- The map of the run date with one row per connection.
WITH clean_apps AS (SELECT * FROM current_apps),
dated_connections AS (SELECT *, DATE '2026-03-09' AS as_of FROM current_connections),
clean_connections AS $review_ages
SELECT * FROM $master_map
