SELECT app_id, if(a.owner <> 'UNKNOWN', a.owner, coalesce(reviewer, 'UNKNOWN')) AS owner,
    CASE WHEN a.owner <> 'UNKNOWN' THEN 'application_inventory' WHEN reviewer IS NOT NULL THEN 'connection_log'
        ELSE 'none' END AS owner_source
FROM current_apps AS a LEFT JOIN (
    SELECT app_id,
        first(reviewed_by ORDER BY last_reviewed DESC NULLS LAST, connection_id DESC NULLS LAST, reviewed_by DESC)
            AS reviewer
    FROM clean_connections WHERE reviewed_by <> 'UNKNOWN' GROUP BY app_id) USING (app_id)
