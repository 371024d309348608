SELECT ticket_id, app_id, assignee, opened_at + INTERVAL 24 HOUR AS escalate_at,
    least(acknowledged_at, closed_at) AS responded_at, coalesce(manager_email, 'iam_team') AS escalate_to
FROM remediation_tickets LEFT JOIN staff_directory ON email = assignee
WHERE gap_type = 'STALE_REVIEW' AND risk_range = 'HIGH' AND escalate_at < TIMESTAMP '2026-03-09'
    AND (responded_at IS NULL OR responded_at > escalate_at)
