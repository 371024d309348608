WITH clean_apps AS (SELECT * FROM current_apps),
requirement_tiers AS $requirement_tiers,
required_pairs AS $required_pairs,
b AS (WITH master_map AS (SELECT * FROM current_map) SELECT * FROM $findings),
a AS (WITH master_map AS (SELECT * FROM refresh_master_map) SELECT * FROM $findings)
SELECT coalesce(b.gap_type, a.gap_type) AS gap_type, coalesce(b.app_id, a.app_id) AS app_id,
    coalesce(b.subject, a.subject) AS subject,
    CASE WHEN b.gap_type IS NULL THEN 'new' WHEN a.gap_type IS NULL THEN 'resolved' ELSE 'persisting' END
        AS finding_state,
    b.risk_range AS risk_before, a.risk_range AS risk_after
FROM b FULL JOIN a ON a.gap_type = b.gap_type AND a.app_id = b.app_id AND a.subject IS NOT DISTINCT FROM b.subject
