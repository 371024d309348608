SELECT connection_id, c.last_reviewed AS previous_review, incoming_review,
    greatest(c.last_reviewed, incoming_review) AS last_reviewed,
    greatest(c.last_reviewed, incoming_review) IS DISTINCT FROM c.last_reviewed AS overwritten
FROM current_connections AS c LEFT JOIN (
    SELECT connection_id, max(last_reviewed) AS incoming_review
    FROM usable_updates WHERE change_type = 'UPSERT' GROUP BY connection_id) USING (connection_id)
