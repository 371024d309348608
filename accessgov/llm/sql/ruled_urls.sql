-- Every page with its host, its path, and the longest rule that fits. Without a rule, the verdict is the model's.
WITH rules (verdict, domain, prefix) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parsed AS (
    SELECT page_id, row_number() OVER () AS place,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parsed LEFT JOIN rules ON (host = domain OR suffix(host, '.' || domain)) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
