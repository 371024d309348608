WITH seen AS (
    (WITH run AS (SELECT TIMESTAMP '2026-03-09 08:00' AS run_ts) SELECT * FROM $findings_of_run) UNION ALL
    (WITH run AS (SELECT TIMESTAMP '2026-03-16 08:00' AS run_ts) SELECT * FROM $findings_of_run) UNION ALL
    (WITH run AS (SELECT TIMESTAMP '2026-03-23 08:00' AS run_ts) SELECT * FROM $findings_of_run) UNION ALL
    (WITH run AS (SELECT TIMESTAMP '2026-03-30 08:00' AS run_ts) SELECT * FROM $findings_of_run) UNION ALL
    (WITH run AS (SELECT TIMESTAMP '2026-04-06 08:00' AS run_ts) SELECT * FROM $findings_of_run)),
numbered AS (
    SELECT *, day - 7 * (row_number() OVER (PARTITION BY gap_type, app_id, subject ORDER BY day))::INTEGER AS series
    FROM seen),
episodes AS (
    SELECT gap_type, app_id, subject, min(day) AS first_seen, nullif(max(day), DATE '2026-04-06') + 7 AS resolved_on,
        arg_min(risk_range, day) AS risk_range
    FROM numbered GROUP BY gap_type, app_id, subject, series)
SELECT e.*, coalesce(r.priority, 'MEDIUM') AS priority, first_seen + coalesce(r.deadline_days, 30) AS deadline,
    resolved_on IS NULL AND deadline < DATE '2026-04-06' AS is_overdue
FROM episodes AS e LEFT JOIN remediation_rules AS r USING (gap_type, risk_range)
