-- The conflicts of both feeds. That of a connection belongs to the application which the log names.
SELECT 'app_updates' AS feed, * FROM app_field_conflicts
UNION ALL BY NAME
SELECT 'connection_updates' AS feed, c.*, app_id
FROM connection_field_conflicts AS c JOIN current_connections USING (connection_id)
