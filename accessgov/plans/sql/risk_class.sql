-- The risk class of a row that has a connection's and its application's columns.
CASE
    WHEN data_sensitivity = 'HIGH' AND trim(business_critical, $white_space) = 'Yes'
        AND trim(environment, $white_space) = 'Production' THEN 'HIGH'
    WHEN data_sensitivity = 'MEDIUM' OR is_stale OR upper(connection_status) IN ('PENDING', 'UNDOCUMENTED', '')
        THEN 'MEDIUM'
    ELSE 'LOW'
END
