SELECT ticket_id, coalesce(t.gap_type, f.gap_type) AS gap_type, coalesce(t.app_id, f.app_id) AS app_id,
    coalesce(t.subject, f.subject) AS subject,
    CASE
        WHEN ticket_id IS NULL THEN 'create'
        WHEN f.gap_type IS NULL THEN 'close_resolved'
        WHEN ticket_id = min(ticket_id) OVER (PARTITION BY f.gap_type, f.app_id, f.subject) THEN 'keep'
        ELSE 'close_duplicate'
    END AS sync_action,
    CASE WHEN ticket_id IS NULL THEN DATE '2026-03-09' + deadline_days END AS deadline
FROM (SELECT * FROM remediation_tickets WHERE closed_at IS NULL) AS t
FULL JOIN open_findings AS f
    ON f.gap_type = t.gap_type AND f.app_id = t.app_id AND f.subject IS NOT DISTINCT FROM t.subject
WHERE ticket_id IS NOT NULL OR priority = 'CRITICAL'
