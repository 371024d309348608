-- Faults about the same subject, merged.
SELECT gap_type, app_id, subject, $highest_risk AS risk_range
FROM $all_faults
WHERE app_id IS NOT NULL AND (subject IS NOT NULL OR gap_type = 'UNKNOWN_OWNER')
GROUP BY gap_type, app_id, subject
