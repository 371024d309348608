SELECT update_id, field_name, app_id, held.value AS current_value, sent.value AS incoming_value,
    conflict_resolution, escalation, arrived_at::DATE + sla_days AS due_date
FROM supplied_app_values AS sent
JOIN (
    UNPIVOT (SELECT * FROM current_apps)
    ON app_name, owner, department, sub_department, environment, data_sensitivity, business_critical, region
    INTO NAME field_name VALUE value) AS held USING (app_id, field_name)
JOIN field_rules USING (field_name)
WHERE authoritative_source = source_system AND held.value NOT IN ('UNKNOWN', sent.value)
