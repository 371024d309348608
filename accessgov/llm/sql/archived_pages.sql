WITH digested AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages)
SELECT page_id, payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            1 + (('0x' || substr(hex, 1 + 10 * (digit // 8), 10))::BIGINT >> (35 - 5 * (digit % 8))) % 32, 1)
        FOR digit IN range(32)], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to,
    NULL::VARCHAR AS problem
FROM digested
