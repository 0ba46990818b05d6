WITH dimension_keys (table_name, key_value) AS (
    SELECT DISTINCT 'users', userid FROM staging_events
    UNION ALL SELECT DISTINCT 'time', ts::VARCHAR FROM {{play_events}}
    UNION ALL SELECT 'artists', artist_id FROM {{artist_versions}}
    UNION ALL SELECT 'songs', song_id FROM {{dated_catalogue}}
        WHERE NOT bad_year GROUP BY song_id, title, artist_id, year_no, duration
)
SELECT table_name, key_value, count(*) AS row_count
FROM dimension_keys
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
