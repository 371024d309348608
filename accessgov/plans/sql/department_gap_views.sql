SELECT department, g.* FROM governance_gaps AS g LEFT JOIN current_apps USING (app_id)
