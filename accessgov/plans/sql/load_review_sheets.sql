-- The records that are as wide as their sheet's header. Holds for sheets whose quoting is intact.
WITH lines AS (
    SELECT sheet_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
    FROM (
        SELECT sheet_id, regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
        FROM review_sheets)),
cells AS (
    SELECT sheet_id, record_no,
        [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
    FROM lines),
named AS (
    SELECT sheet_id, r.record_no, h.fields AS header,
        [if(field IN $null_tokens, NULL, field) FOR field IN r.fields] AS cell
    FROM cells AS r JOIN cells AS h USING (sheet_id)
    WHERE h.record_no = 0 AND r.record_no > 0 AND len(r.fields) = len(h.fields)
        AND list_has_all(h.fields, ['connection_id', 'app_id', 'iam_product_id']))
SELECT sheet_id, record_no::INTEGER AS record_no,
    cell[list_position(header, 'connection_id')] AS connection_id,
    cell[list_position(header, 'app_id')] AS app_id,
    cell[list_position(header, 'iam_product_id')] AS iam_product_id,
    cell[list_position(header, 'connection_status')] AS connection_status,
    cell[list_position(header, 'last_reviewed')] AS last_reviewed,
    cell[list_position(header, 'reviewed_by')] AS reviewed_by,
    cell[list_position(header, 'notes')] AS notes
FROM named
