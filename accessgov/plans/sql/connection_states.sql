-- The state after each usable update; of those made at the same time, only the last counts.
SELECT connection_id, changed_at, app_id, if(change_type = 'DELETE', 'DELETED', upper(connection_status)) AS state
FROM usable_updates
QUALIFY update_id = max(update_id) OVER (PARTITION BY connection_id, changed_at)
