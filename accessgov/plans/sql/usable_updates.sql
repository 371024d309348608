-- The updates that may change the log.
SELECT * FROM clean_connection_updates
WHERE source_system = 'connection_log' AND change_type IN ('UPSERT', 'DELETE') AND connection_id IS NOT NULL
