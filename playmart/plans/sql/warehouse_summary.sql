-- The table sizes and both reports after a single build.
SELECT
    'rows' AS section,
    list_position(
        ['staging_events', 'staging_songs', 'songplay', 'users', 'songs', 'artists', 'time'], table_name
    )::INTEGER AS position,
    table_name AS name, NULL AS last_name, row_count AS cnt
FROM {{warehouse_counts}}
UNION ALL
SELECT * FROM {{run_reports}}
