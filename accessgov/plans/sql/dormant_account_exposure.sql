WITH latest AS (
    SELECT *, coalesce(dormant_accounts BETWEEN 0 AND accounts, false) AS is_counted
    FROM access_reviews WHERE connection_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY completed_at DESC, review_id DESC) = 1),
summed AS (
    SELECT department, data_sensitivity, count(*) AS approved_connections,
        count(*) FILTER (NOT is_counted) AS uncounted_connections,
        count(*) FILTER (is_counted AND dormant_accounts > 0) AS exposed_connections,
        sum(if(is_counted, accounts, 0))::BIGINT AS accounts,
        sum(if(is_counted, dormant_accounts, 0))::BIGINT AS dormant_accounts
    FROM latest LEFT JOIN current_apps USING (app_id)
    WHERE outcome = 'APPROVED'
    GROUP BY department, data_sensitivity)
SELECT *, 100.0::DOUBLE * dormant_accounts / nullif(accounts, 0) AS dormant_pct FROM summed
