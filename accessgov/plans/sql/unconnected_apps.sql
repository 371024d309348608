SELECT app_id, app_name, department, data_sensitivity, owner = 'UNKNOWN' AS is_ownerless
FROM current_apps ANTI JOIN clean_connections USING (app_id)
