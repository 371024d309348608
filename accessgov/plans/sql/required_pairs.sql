-- One row per application and product that its tier requires.
SELECT app_id, tier, unnest(required_products) AS iam_product_id FROM requirement_tiers
