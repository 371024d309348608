-- Grows the common sets by one product at a time.
WITH RECURSIVE held AS (
    SELECT DISTINCT app_id, iam_product_id AS product FROM clean_connections
    WHERE app_id IS NOT NULL AND iam_product_id IS NOT NULL),
shares AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product) / n AS share
    FROM (SELECT *, (SELECT count(DISTINCT app_id) FROM held) AS n FROM held)),
grown (app_id, n, bundle, bundle_size, last_product, by_chance) AS (
    SELECT app_id, n, product, 1, product, share FROM shares
    UNION ALL
    SELECT app_id, grown.n, bundle || ',' || product, bundle_size + 1, product, by_chance * share
    FROM grown JOIN shares USING (app_id)
    WHERE product > last_product
    QUALIFY 50 * count(*) OVER (PARTITION BY bundle, product) >= grown.n)
SELECT bundle, bundle_size, count(*) AS apps, apps / n AS support, support / min(by_chance) AS lift
FROM grown WHERE bundle_size >= 2 GROUP BY bundle, bundle_size, n
