-- The newest version of each connection, unless that is a delete. The log's row is older than any update.
SELECT connection_id, app_id, iam_product_id, connection_status, last_reviewed, reviewed_by, notes,
    update_id AS last_update_id
FROM (SELECT * FROM current_connections UNION ALL BY NAME SELECT * FROM usable_updates)
QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    AND change_type IS DISTINCT FROM 'DELETE'
