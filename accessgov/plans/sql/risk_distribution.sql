SELECT risk_range, count(is_stale) AS connections,
    100.0::DOUBLE * connections / nullif((SELECT count(*) FROM master_map), 0) AS share_pct
FROM (SELECT unnest(['HIGH', 'MEDIUM', 'LOW']) AS risk_range) LEFT JOIN master_map USING (risk_range)
GROUP BY risk_range
