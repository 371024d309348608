-- Ages whatever is called dated_connections to its column as_of.
SELECT * EXCLUDE (as_of),
    (as_of - last_reviewed)::INTEGER AS days_since_review,
    coalesce(as_of - last_reviewed > 180, false) AS is_stale
FROM dated_connections
