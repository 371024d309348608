-- The highest tier among each application's rows, and the products of that tier.
SELECT app_id,
    min(CASE
        WHEN data_sensitivity = 'HIGH' AND business_critical = 'Yes' AND environment = 'Production' THEN 'HIGH'
        WHEN data_sensitivity = 'MEDIUM' THEN 'MEDIUM' END) AS tier,
    if(tier = 'HIGH', ['IAM001', 'IAM002', 'IAM003', 'IAM004', 'IAM005'], ['IAM001', 'IAM003', 'IAM004'])
        AS required_products
FROM clean_apps
WHERE app_id IS NOT NULL
GROUP BY app_id
HAVING tier IS NOT NULL
