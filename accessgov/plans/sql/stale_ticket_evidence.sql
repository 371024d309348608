SELECT ticket_id, subject, review_id, completed_at, coalesce(completed_at >= opened_at, false) AS is_backed
FROM remediation_tickets LEFT JOIN access_reviews ON connection_id = subject AND completed_at <= closed_at
WHERE gap_type = 'STALE_REVIEW' AND closed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY completed_at DESC, review_id DESC) = 1
