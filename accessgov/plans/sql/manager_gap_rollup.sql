WITH owned AS (
    SELECT lower(trim(owner, $white_space)) AS email, count(DISTINCT app_id) AS own_apps, count(gap_type) AS own_gaps,
        count(*) FILTER (risk_range = 'HIGH') AS own_high
    FROM current_apps LEFT JOIN governance_gaps USING (app_id) GROUP BY ALL)
SELECT above AS email, count(*) AS team_size, coalesce(sum(own_apps), 0)::BIGINT AS apps,
    coalesce(sum(own_gaps), 0)::BIGINT AS gaps, coalesce(sum(own_high), 0)::BIGINT AS high_risk_gaps
FROM reporting_lines LEFT JOIN owned USING (email)
GROUP BY above
