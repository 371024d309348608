WITH texts AS (
    SELECT 'app_inventory' AS source_table, app_id AS record_id, last_updated AS date_text FROM app_inventory
    UNION ALL
    SELECT 'connection_log', connection_id, last_reviewed FROM connection_log),
formats (format_no, shape) AS (VALUES
    (1, '\d{4}-\d\d?-\d\d?'), (2, '\d\d/\d\d/\d{4}'), (3, '\d\d/\d\d/\d{4}'), (4, '\d{4}/\d\d/\d\d'),
    (5, '\d\d\.\d\d\.\d{4}'), (6, '\d\d-[A-Za-z]{3}-\d{4}'), (7, '\d{8}')),
attempts AS (
    SELECT date_text, format_no, CASE format_no
            WHEN 1 THEN try_strptime(bare, '%Y-%m-%d') WHEN 2 THEN try_strptime(bare, '%d/%m/%Y')
            WHEN 3 THEN try_strptime(bare, '%m/%d/%Y') WHEN 4 THEN try_strptime(bare, '%Y/%m/%d')
            WHEN 5 THEN try_strptime(bare, '%d.%m.%Y') WHEN 6 THEN try_strptime(bare, '%d-%b-%Y')
            WHEN 7 THEN try_strptime(bare, '%Y%m%d') END::DATE AS day
    FROM (SELECT DISTINCT date_text, trim(date_text, $white_space) AS bare FROM texts)
    JOIN formats ON regexp_full_match(bare, shape))
SELECT texts.*, parsed_date, first_format AS format_no
FROM texts LEFT JOIN (
    SELECT date_text, arg_min(day, format_no) AS parsed_date, min(format_no) AS first_format
    FROM attempts WHERE year(day) > 0 GROUP BY date_text) USING (date_text)
