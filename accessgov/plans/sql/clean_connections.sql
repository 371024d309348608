-- The standardised log, aged to the run date.
WITH dated_connections AS (SELECT *, DATE '2026-03-09' AS as_of FROM standardised_connections)
SELECT * FROM $review_ages
