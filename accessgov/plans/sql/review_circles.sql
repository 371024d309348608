-- The least application id spreads over shared reviewers until nothing changes.
WITH RECURSIVE signed AS (
    SELECT DISTINCT app_id, nullif(nullif(lower(trim(reviewed_by, $white_space)), ''), 'unknown') AS reviewer
    FROM clean_connections WHERE app_id IS NOT NULL),
spread (app_id, circle_id) USING KEY (app_id) AS (
    SELECT DISTINCT app_id, app_id FROM signed
    UNION ALL
    SELECT signed.app_id, min(offer)
    FROM (SELECT reviewer, min(circle_id) AS offer FROM spread JOIN signed USING (app_id) GROUP BY reviewer)
    JOIN signed USING (reviewer)
    JOIN recurring.spread AS known ON known.app_id = signed.app_id AND offer < known.circle_id
    GROUP BY signed.app_id)
SELECT app_id, circle_id, circle_apps, circle_reviewers
FROM spread JOIN (
    SELECT circle_id, count(DISTINCT app_id) AS circle_apps, count(DISTINCT reviewer) AS circle_reviewers
    FROM spread JOIN signed USING (app_id) GROUP BY circle_id) USING (circle_id)
