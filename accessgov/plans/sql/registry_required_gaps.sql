SELECT a.app_id, product_id AS iam_product_id, data_sensitivity, product_name,
    coalesce(list_contains(supported_environments, trim(environment, $white_space)), false) AS environment_supported
FROM current_apps AS a
JOIN iam_products ON list_contains(required_for_sensitivity, data_sensitivity)
ANTI JOIN clean_connections AS c ON c.app_id = a.app_id AND c.iam_product_id = product_id
