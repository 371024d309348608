SELECT person AS reviewer, if(email IS NULL, 'not_in_directory', 'after_leaving') AS reason, left_on,
    count(*) AS reviews, count(*) FILTER (outcome = 'APPROVED') AS approved,
    min(completed_at)::DATE AS first_day, max(completed_at)::DATE AS last_day
FROM (SELECT DISTINCT *, lower(trim(reviewer, $white_space)) AS person FROM access_reviews)
LEFT JOIN staff_directory ON email = person
WHERE person NOT IN ('', 'unknown') AND (email IS NULL OR completed_at::DATE > left_on)
GROUP BY person, reason, left_on
