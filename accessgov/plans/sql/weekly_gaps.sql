-- The gaps of three weekly runs over the same sources. Only the stale reviews depend on the run.
WITH runs AS (SELECT unnest(range(TIMESTAMP '2026-03-09 08:00', TIMESTAMP '2026-03-24', INTERVAL 7 DAY)) AS run_ts)
SELECT run_ts, gap_type, app_id, risk_range
FROM runs JOIN governance_gaps ON gap_type <> 'STALE_REVIEW'
UNION ALL
SELECT run_ts, 'STALE_REVIEW', app_id, if(bool_or(risk_range = 'HIGH'), 'HIGH', 'MEDIUM')
FROM runs JOIN master_map ON run_ts::DATE - last_reviewed > 180
GROUP BY run_ts, app_id, last_reviewed
