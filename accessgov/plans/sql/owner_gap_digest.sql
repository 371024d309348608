SELECT person AS owner, sum(items)::BIGINT AS gaps, sum(critical)::BIGINT AS critical_gaps, count(*) AS apps,
    min(due) AS first_deadline, list(app_id ORDER BY due, app_id)[:5] AS urgent_apps
FROM (
    SELECT lower(trim(owner, $white_space)) AS person, app_id, count(*) AS items,
        count(*) FILTER (priority = 'CRITICAL') AS critical, min(deadline) AS due
    FROM remediation_queue JOIN current_apps USING (app_id) GROUP BY ALL)
WHERE person NOT IN ('', 'unknown')
GROUP BY person
