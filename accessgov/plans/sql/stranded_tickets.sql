WITH leavers AS (SELECT email FROM staff_directory WHERE left_on <= DATE '2026-03-09'),
nearest AS (
    SELECT email, arg_min(above, hops) AS successor
    FROM reporting_lines WHERE above NOT IN (SELECT email FROM leavers) GROUP BY email),
open_tickets AS (
    SELECT *, lower(trim(assignee, $white_space)) AS email FROM remediation_tickets WHERE closed_at IS NULL),
judged AS (
    SELECT *,
        CASE
            WHEN coalesce(email, '') IN ('', 'unknown') THEN 'unassigned'
            WHEN email NOT IN (SELECT email FROM staff_directory) THEN 'not_in_directory'
            WHEN email IN (SELECT email FROM leavers) THEN 'assignee_left'
        END AS reason
    FROM open_tickets)
SELECT ticket_id, gap_type, risk_range, app_id, assignee, opened_at, reason,
    coalesce(successor, 'iam_team') AS reassign_to
FROM judged LEFT JOIN nearest USING (email)
WHERE reason IS NOT NULL
