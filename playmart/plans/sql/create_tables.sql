SELECT * REPLACE (
    CASE table_name
        WHEN 'staging_events' THEN (SELECT count(*) FROM staging_events)
        WHEN 'staging_songs' THEN (SELECT count(*) FROM staging_songs)
        ELSE 0
    END AS row_count
)
FROM {{reset_warehouse}}
