-- Holds for sources that have rows.
WITH cells AS (
    SELECT 'app_inventory' AS source_table, * FROM app_inventory UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'connection_log', * FROM connection_log UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))),
frequencies AS (
    SELECT source_table, column_name, CASE WHEN cell NOT IN $null_tokens THEN cell END AS value, count(*) AS n
    FROM cells GROUP BY ALL)
SELECT source_table, column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count,
    coalesce(sum(n) FILTER (value <> trim(value, $white_space)), 0)::BIGINT AS padded_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM frequencies GROUP BY source_table, column_name
