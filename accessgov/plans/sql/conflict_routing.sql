WITH employed AS (SELECT * FROM staff_directory WHERE left_on IS NULL OR left_on > DATE '2026-04-06'),
heads AS (SELECT department, min(email) AS email FROM employed WHERE job_role = 'department_head' GROUP BY department)
SELECT feed, update_id, field_name, app_id, connection_id, current_value, incoming_value, conflict_resolution,
    escalation,
    CASE WHEN o.email IS NOT NULL THEN 'application_owner' WHEN h.email IS NOT NULL THEN 'department_head'
        ELSE 'iam_team' END AS routed_to,
    coalesce(o.email, h.email) AS assignee,
    due_date, coalesce(due_date < DATE '2026-04-06', false) AS is_overdue
FROM feed_conflicts
LEFT JOIN current_apps AS a USING (app_id)
LEFT JOIN employed AS o ON o.email = if(escalation = 'application_owner', lower(trim(a.owner, $white_space)), NULL)
LEFT JOIN heads AS h ON h.department = if(escalation IN ('application_owner', 'department_head'), a.department, NULL)
WHERE escalation <> 'none'
