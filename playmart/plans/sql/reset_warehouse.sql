WITH described AS (
    SELECT 'staging_events' AS table_name, row_number() OVER () AS n, * FROM (DESCRIBE staging_events)
    UNION ALL SELECT 'staging_songs', row_number() OVER (), * FROM (DESCRIBE staging_songs)
    UNION ALL SELECT 'songplay', row_number() OVER (), *
        FROM (DESCRIBE SELECT 0::BIGINT AS songplay_id, * FROM {{play_fact}})
    UNION ALL SELECT 'users', row_number() OVER (), * FROM (DESCRIBE FROM {{dim_users}})
    UNION ALL SELECT 'songs', row_number() OVER (), * FROM (DESCRIBE FROM {{dim_songs}})
    UNION ALL SELECT 'artists', row_number() OVER (), * FROM (DESCRIBE FROM {{dim_artists}})
    UNION ALL SELECT 'time', row_number() OVER (), * FROM (DESCRIBE FROM {{dim_time}})
)
SELECT
    table_name, n::INTEGER AS position, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
        AS data_type,
    0::BIGINT AS row_count
FROM described
