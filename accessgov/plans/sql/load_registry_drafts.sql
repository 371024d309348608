-- One row per element of each readable draft's product array.
SELECT draft_id, entry_no::INTEGER AS entry_no,
    entry ->> 'product_id' AS product_id,
    entry ->> 'product_name' AS product_name,
    entry ->> 'type' AS type,
    try_cast(entry -> 'coverage' AS VARCHAR[]) AS coverage,
    try_cast(entry -> 'supported_environments' AS VARCHAR[]) AS supported_environments,
    try_cast(entry -> 'required_for_sensitivity' AS VARCHAR[]) AS required_for_sensitivity,
    CASE WHEN json_type(entry, 'review_cycle_days') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(entry ->> 'review_cycle_days' AS INTEGER) END AS review_cycle_days
FROM (
    SELECT draft_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM (
        SELECT draft_id, json_extract(if(json_valid(body), body, '{}'), '$.iam_products[*]') AS entries
        FROM registry_drafts))
