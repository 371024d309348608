WITH starts AS (
    SELECT * FROM (
        SELECT connection_id, changed_at, state FROM connection_states
        UNION ALL
        SELECT connection_id, NULL, upper(connection_status) FROM current_connections)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY connection_id ORDER BY changed_at NULLS FIRST))
SELECT connection_id, (row_number() OVER in_order)::INTEGER AS version_no, state, changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY connection_id ORDER BY changed_at NULLS FIRST)
