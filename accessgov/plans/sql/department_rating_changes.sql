WITH clean_apps AS (SELECT * FROM current_apps),
b AS (WITH master_map AS (SELECT * FROM current_map) SELECT * FROM $department_scorecard),
a AS (WITH master_map AS (SELECT * FROM refresh_master_map) SELECT * FROM $department_scorecard)
SELECT department, b.coverage_pct AS coverage_before, a.coverage_pct AS coverage_after,
    b.stale_connections AS stale_before, a.stale_connections AS stale_after,
    b.risk_rating AS rating_before, a.risk_rating AS rating_after,
    CASE sign(list_position(['CRITICAL', 'AT RISK', 'MONITOR', 'COMPLIANT'], rating_after)
            - list_position(['CRITICAL', 'AT RISK', 'MONITOR', 'COMPLIANT'], rating_before))
        WHEN 1 THEN 'better' WHEN -1 THEN 'worse' ELSE 'same' END AS trend
FROM b JOIN a USING (department)
