WITH disputes AS (
    SELECT field_name, count(*) AS conflicts, count(DISTINCT coalesce(connection_id, app_id)) AS records,
        count(*) FILTER (due_date < DATE '2026-04-06') AS overdue
    FROM feed_conflicts GROUP BY field_name)
SELECT field_name, update_mode, authoritative_source, schedule_days, conflict_resolution, escalation, sla_days,
    CASE WHEN update_mode = 'SCHEDULED' AND authoritative_source = 'application_inventory' AND schedule_days IS NOT NULL
        THEN (SELECT count(*) FROM current_apps WHERE coalesce(last_updated + schedule_days <= DATE '2026-04-06', true))
    END AS refresh_due,
    coalesce(conflicts, 0) AS conflicts, coalesce(records, 0) AS disputed_records,
    coalesce(overdue, 0) AS overdue_conflicts
FROM field_rules LEFT JOIN disputes USING (field_name)
