SELECT connection_id, review_id, completed_at::DATE AS review_date, last_reviewed,
    CASE
        WHEN outcome = 'REVOKED' AND upper(connection_status) = 'ACTIVE' THEN 'revoked_but_active'
        WHEN last_reviewed IS NULL THEN 'date_missing'
        WHEN last_reviewed < review_date THEN 'log_behind'
        WHEN last_reviewed > review_date THEN 'log_ahead'
    END AS mismatch
FROM current_connections JOIN (
    SELECT * FROM access_reviews
    QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY completed_at DESC, review_id DESC) = 1)
    USING (connection_id)
WHERE mismatch IS NOT NULL
