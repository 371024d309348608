SELECT app_id, field_name, owner, last_updated + schedule_days AS due_date,
    (DATE '2026-03-09' - due_date)::INTEGER AS days_overdue
FROM current_apps JOIN field_rules ON last_updated IS NULL OR last_updated + schedule_days <= DATE '2026-03-09'
WHERE update_mode = 'SCHEDULED' AND authoritative_source = 'application_inventory' AND schedule_days IS NOT NULL
