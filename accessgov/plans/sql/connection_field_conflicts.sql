WITH compared AS (
    SELECT update_id, connection_id, source_system, arrived_at,
        unnest(['connection_status', 'last_reviewed', 'reviewed_by']) AS field_name,
        unnest([nullif(upper(c.connection_status), 'UNDOCUMENTED'), c.last_reviewed::VARCHAR,
            nullif(c.reviewed_by, 'UNKNOWN')]) AS current_value,
        unnest([nullif(upper(u.connection_status), 'UNDOCUMENTED'), u.last_reviewed::VARCHAR,
            nullif(u.reviewed_by, 'UNKNOWN')]) AS incoming_value
    FROM clean_connection_updates AS u JOIN current_connections AS c USING (connection_id)
    WHERE change_type = 'UPSERT')
SELECT update_id, field_name, connection_id, current_value, incoming_value,
    if(field_name = 'last_reviewed' AND conflict_resolution = 'use_most_recent',
        greatest(current_value, incoming_value), current_value) AS kept_value,
    conflict_resolution, escalation, arrived_at::DATE + sla_days AS due_date
FROM compared JOIN field_rules USING (field_name)
WHERE authoritative_source = source_system AND current_value <> incoming_value
