SELECT department, total_apps, high_sensitivity_apps, stale_connections, high_risk_connections, risk_rating,
    least(coverage_pct, 100) AS shown_pct,
    CASE WHEN shown_pct >= 95 THEN 'GOOD' WHEN shown_pct >= 80 THEN 'FAIR' ELSE 'POOR' END AS coverage_band
FROM department_scorecard
