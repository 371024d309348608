SELECT * FROM governance_gaps WHERE gap_type = 'UNDOCUMENTED_CONNECTION'
