SELECT * FROM governance_gaps WHERE gap_type = 'MISSING_CONNECTION'
