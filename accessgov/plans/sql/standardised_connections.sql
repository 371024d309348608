-- The log with blanks made null, defaults filled and the date read. Further columns pass through.
SELECT * REPLACE (
    CASE WHEN connection_id NOT IN $null_tokens THEN connection_id END AS connection_id,
    CASE WHEN app_id NOT IN $null_tokens THEN app_id END AS app_id,
    CASE WHEN iam_product_id NOT IN $null_tokens THEN iam_product_id END AS iam_product_id,
    CASE WHEN connection_status NOT IN $null_tokens THEN trim(connection_status, $white_space)
        ELSE 'UNDOCUMENTED' END AS connection_status,
    CASE WHEN regexp_full_match(last_reviewed, '\d{4}-\d\d?-\d\d?') AND last_reviewed NOT LIKE '0000%'
        THEN try_cast(last_reviewed AS DATE) END AS last_reviewed,
    CASE WHEN reviewed_by NOT IN $null_tokens THEN reviewed_by ELSE 'UNKNOWN' END AS reviewed_by,
    CASE WHEN notes NOT IN $null_tokens THEN notes END AS notes)
FROM connection_log
