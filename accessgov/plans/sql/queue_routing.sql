WITH employed AS (SELECT * FROM staff_directory WHERE left_on IS NULL OR left_on > DATE '2026-03-09'),
heads AS (SELECT department, min(email) AS email FROM employed WHERE job_role = 'department_head' GROUP BY department)
SELECT gap_type, app_id, detail, priority, responsible_owner,
    CASE WHEN o.email IS NOT NULL THEN 'application_owner' WHEN h.email IS NOT NULL THEN 'department_head'
        ELSE 'iam_team' END AS routed_to,
    coalesce(o.email, h.email) AS assignee
FROM remediation_queue
LEFT JOIN current_apps AS a USING (app_id)
LEFT JOIN employed AS o
    ON o.email = if(responsible_owner = 'application_owner', lower(trim(a.owner, $white_space)), NULL)
LEFT JOIN heads AS h
    ON h.department = if(responsible_owner IN ('application_owner', 'department_head'), a.department, NULL)
