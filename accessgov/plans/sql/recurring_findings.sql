WITH paired AS (
    SELECT t.ticket_id, t.gap_type, t.app_id, t.subject, t.opened_at, min(t.opened_on - e.closed_on) AS quiet_days
    FROM dated_tickets AS t
    LEFT JOIN dated_tickets AS e ON e.gap_type = t.gap_type AND e.app_id = t.app_id
        AND e.subject IS NOT DISTINCT FROM t.subject AND e.closed_at < t.opened_at
    GROUP BY ALL)
SELECT gap_type, app_id, subject, count(*) AS tickets, count(quiet_days) AS recurrences,
    min(quiet_days)::INTEGER AS shortest_quiet_days, max(opened_at) AS last_opened_at
FROM paired GROUP BY gap_type, app_id, subject HAVING recurrences > 0
