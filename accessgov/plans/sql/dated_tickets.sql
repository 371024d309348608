-- The tickets that were not closed before they opened, with their days.
SELECT t.*, opened_at::DATE AS opened_on, closed_at::DATE AS closed_on,
    opened_on + coalesce(deadline_days, 30) AS due_on
FROM remediation_tickets AS t LEFT JOIN remediation_rules USING (gap_type, risk_range)
WHERE closed_at IS NULL OR closed_at >= opened_at
