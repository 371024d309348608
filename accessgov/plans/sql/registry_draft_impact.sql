WITH drafts AS (SELECT DISTINCT draft_id FROM load_registry_drafts),
proposed AS (
    SELECT DISTINCT draft_id, a.app_id, product_id AS iam_product_id, true AS in_draft
    FROM current_apps AS a
    JOIN load_registry_drafts ON list_contains(required_for_sensitivity, data_sensitivity) AND product_id IS NOT NULL
    ANTI JOIN clean_connections AS c ON c.app_id = a.app_id AND c.iam_product_id = product_id),
present AS (
    SELECT unnest((SELECT list(draft_id) FROM drafts)) AS draft_id, app_id, iam_product_id, true AS in_registry
    FROM registry_required_gaps)
SELECT draft_id, count(in_draft) AS draft_gaps,
    count(in_draft) FILTER (in_registry IS NULL) AS new_gaps,
    count(in_registry) FILTER (in_draft IS NULL) AS dropped_gaps,
    count(DISTINCT app_id) FILTER (in_draft IS NULL OR in_registry IS NULL) AS affected_apps
FROM drafts
LEFT JOIN (SELECT * FROM proposed FULL JOIN present USING (draft_id, app_id, iam_product_id)) USING (draft_id)
GROUP BY draft_id
