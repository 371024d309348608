SELECT * FROM governance_gaps WHERE gap_type = 'MISSING_REVIEW_DATE'
