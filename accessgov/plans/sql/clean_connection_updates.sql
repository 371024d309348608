-- Each update of the connection feed once, standardised as the log is.
WITH connection_log AS (SELECT DISTINCT * FROM connection_updates)
SELECT * FROM $standardised_connections
