SELECT department,
    (row_number() OVER (PARTITION BY department ORDER BY critical_gaps DESC, gaps DESC, app_id))::INTEGER AS app_rank,
    app_id, app_name, critical_gaps, gaps
FROM (
    SELECT department, app_id, a.app_name, count(*) FILTER (priority = 'CRITICAL') AS critical_gaps, count(*) AS gaps
    FROM current_apps AS a JOIN remediation_queue USING (app_id) GROUP BY ALL)
QUALIFY app_rank <= 3
