SELECT day AS backlog_date, gap_type,
    count(*) FILTER (opened_on = day) AS opened,
    count(*) FILTER (closed_on = day) AS closed,
    count(*) FILTER (opened_on <= day AND (closed_on IS NULL OR closed_on > day)) AS backlog,
    count(*) FILTER (opened_on <= day AND (closed_on IS NULL OR closed_on > day) AND due_on < day) AS overdue
FROM (SELECT *, DATE '2025-03-09' + unnest(range(365))::INTEGER AS day FROM dated_tickets)
GROUP BY day, gap_type
