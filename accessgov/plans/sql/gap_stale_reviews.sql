SELECT * FROM governance_gaps WHERE gap_type = 'STALE_REVIEW'
