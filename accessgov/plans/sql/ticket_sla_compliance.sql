SELECT date_trunc('month', opened_on)::DATE AS opened_month, gap_type, count(*) AS tickets,
    count(*) FILTER (closed_on <= due_on) AS closed_in_time,
    count(*) FILTER (closed_on > due_on) AS closed_late,
    count(*) FILTER (closed_on IS NULL AND due_on < DATE '2026-03-09') AS open_overdue,
    count(*) FILTER (closed_on IS NULL AND due_on >= DATE '2026-03-09') AS open_in_time,
    median((epoch_us(closed_at) - epoch_us(opened_at)) / 3600e6) AS median_hours
FROM dated_tickets GROUP BY ALL
