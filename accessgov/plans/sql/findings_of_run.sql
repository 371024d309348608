-- The findings over the sources and all that the feeds had delivered by the time run_ts in whatever is called run.
WITH app_updates AS (SELECT * FROM main.app_updates WHERE arrived_at < (SELECT run_ts FROM run)),
supplied_app_values AS $supplied_app_values,
usable_updates AS (SELECT * FROM $usable_updates WHERE arrived_at < (SELECT run_ts FROM run)),
clean_apps AS $merge_app_inventory,
dated_connections AS (SELECT *, (SELECT run_ts::DATE FROM run) AS as_of FROM $merge_connection_log),
clean_connections AS $review_ages,
master_map AS $master_map,
requirement_tiers AS $requirement_tiers,
required_pairs AS $required_pairs
SELECT *, (SELECT run_ts::DATE FROM run) AS day FROM $findings
