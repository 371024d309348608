-- One row per update of the application feed and field for which it supplies a value.
SELECT * FROM (
    SELECT * REPLACE (if(field_name = 'data_sensitivity', upper(trim(value, $white_space)), value) AS value)
    FROM (
        UNPIVOT (SELECT DISTINCT * FROM app_updates)
        ON app_name, owner, department, sub_department, environment, data_sensitivity, business_critical, region
        INTO NAME field_name VALUE value)
    WHERE value NOT IN $null_tokens)
WHERE value <> 'UNKNOWN'
