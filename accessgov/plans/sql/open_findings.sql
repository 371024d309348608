SELECT f.*, coalesce(r.priority, 'MEDIUM') AS priority, coalesce(r.deadline_days, 30) AS deadline_days
FROM findings AS f LEFT JOIN remediation_rules AS r USING (gap_type, risk_range)
