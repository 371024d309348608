-- The faults of all five kinds, before any are merged.
SELECT gap_type, risk_range, app_id, connection_id AS subject, connection_id, detail, recommended_action
FROM $map_faults
UNION ALL
SELECT 'MISSING_CONNECTION', tier, app_id, iam_product_id, NULL,
    'Required IAM product ' || iam_product_id || ' not connected',
    'Connect ' || app_id || ' to ' || iam_product_id || if(tier = 'HIGH', ' immediately', ' within 30 days')
FROM required_pairs ANTI JOIN master_map USING (app_id, iam_product_id)
UNION ALL
SELECT 'UNKNOWN_OWNER', 'MEDIUM', app_id, NULL, NULL, 'No registered application owner',
    'Assign owner in application inventory within 7 days'
FROM master_map WHERE owner = 'UNKNOWN'
