SELECT * FROM governance_gaps WHERE gap_type = 'UNKNOWN_OWNER'
