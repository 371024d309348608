-- Every document's size, with the size and target of its source. Sources fill up in the order of ceiling per weight.
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (3 * sum(source_size) OVER unfilled - 2 * sum(source_size) OVER ()) / sum(weight) OVER unfilled AS level
    FROM sources
    WINDOW unfilled AS (ORDER BY source_size / weight DESC))
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
