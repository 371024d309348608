-- One row per map row and fault of its connection, with all the row's columns.
SELECT 'STALE_REVIEW' AS gap_type,
    'Last reviewed ' || days_since_review || ' days ago (threshold: 180 days)' AS detail,
    'Schedule immediate access review with application owner' AS recommended_action, *
FROM master_map WHERE is_stale
UNION ALL
SELECT 'UNDOCUMENTED_CONNECTION', 'Connection ' || coalesce(connection_id, 'nan') || ' has no documented status',
    'Review and document connection status within 14 days', *
FROM master_map WHERE upper(connection_status) = 'UNDOCUMENTED'
UNION ALL
SELECT 'MISSING_REVIEW_DATE', 'Active connection ' || coalesce(connection_id, 'nan') || ' has no review date recorded',
    'Confirm review date with application owner', *
FROM master_map WHERE upper(connection_status) = 'ACTIVE' AND last_reviewed IS NULL
