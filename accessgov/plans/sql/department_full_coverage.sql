SELECT department, count(DISTINCT app_id) AS total_apps,
    total_apps - count(DISTINCT app_id) FILTER (gap_type = 'MISSING_CONNECTION') AS fully_covered_apps,
    100.0::DOUBLE * fully_covered_apps / total_apps AS full_coverage_pct,
    count(gap_type) AS gap_count,
    count(*) FILTER (gap_type = 'MISSING_CONNECTION') AS missing_connections,
    count(*) FILTER (gap_type = 'STALE_REVIEW') AS stale_reviews,
    count(*) FILTER (gap_type = 'UNDOCUMENTED_CONNECTION') AS undocumented,
    count(*) FILTER (gap_type = 'UNKNOWN_OWNER') AS unknown_owners,
    count(*) FILTER (gap_type = 'MISSING_REVIEW_DATE') AS missing_review_dates
FROM current_apps LEFT JOIN governance_gaps USING (app_id)
GROUP BY department
