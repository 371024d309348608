WITH sent AS (
    WITH connection_log AS (SELECT * FROM load_review_sheets JOIN review_sheets USING (sheet_id))
    SELECT * FROM $standardised_connections
    WHERE connection_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY uploaded_at DESC, sheet_id DESC, record_no DESC) = 1)
SELECT s.connection_id, sheet_id, s.last_reviewed AS sheet_review, c.last_reviewed AS log_review,
    CASE
        WHEN c.connection_id IS NULL THEN 'not_in_log'
        WHEN s.app_id IS DISTINCT FROM c.app_id OR s.iam_product_id IS DISTINCT FROM c.iam_product_id THEN 'other_link'
        WHEN sheet_review IS NOT NULL AND (log_review IS NULL OR log_review < sheet_review) THEN 'newer_review'
        WHEN upper(s.connection_status) <> upper(c.connection_status) THEN 'status_differs'
        ELSE 'nothing_new'
    END AS verdict
FROM sent AS s LEFT JOIN current_connections AS c ON c.connection_id = s.connection_id
