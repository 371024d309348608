-- The inventory with blanks made null, defaults filled and the date read.
SELECT * REPLACE (
    coalesce(owner, 'UNKNOWN') AS owner,
    coalesce(department, 'UNKNOWN') AS department,
    upper(trim(data_sensitivity, $white_space)) AS data_sensitivity,
    coalesce(business_critical, 'No') AS business_critical,
    CASE WHEN regexp_full_match(last_updated, '\d{4}-\d\d?-\d\d?') AND last_updated NOT LIKE '0000%'
        THEN try_cast(last_updated AS DATE) END AS last_updated)
FROM (SELECT CASE WHEN COLUMNS(*) NOT IN $null_tokens THEN COLUMNS(*) END FROM app_inventory)
