-- The rows and keys of all seven tables after a single build.
SELECT 'staging_events' AS table_name, count(*) AS row_count, NULL AS key_count FROM staging_events
UNION ALL SELECT 'staging_songs', count(*), NULL FROM staging_songs
UNION ALL SELECT * FROM {{build_star}}
