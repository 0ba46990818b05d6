WITH staging_events AS MATERIALIZED {{load_event_logs}},
staging_songs AS MATERIALIZED {{load_song_files}},
rejects (table_name, reason, column_name) AS (
    SELECT 'staging_' || source, reason, column_name FROM {{load_error_report}}
    UNION ALL
    SELECT 'songplay', 'required', if(start_time IS NULL, 'start_time', 'user_id')
    FROM {{matched_pairs}} WHERE start_time IS NULL OR user_id IS NULL
    UNION ALL
    SELECT DISTINCT 'users', 'required', 'user_id' FROM staging_events WHERE userid IS NULL
    UNION ALL
    SELECT 'songs', if(song_id IS NULL, 'required', 'integer'), if(song_id IS NULL, 'song_id', 'year')
    FROM {{dated_catalogue}} WHERE song_id IS NULL OR bad_year
    UNION ALL
    SELECT 'artists', 'required', 'artist_id' FROM staging_songs WHERE artist_id IS NULL
    UNION ALL
    SELECT DISTINCT 'time', 'required', 'start_time' FROM {{play_events}} WHERE ts IS NULL
)
SELECT *, count(*) AS records FROM rejects GROUP BY ALL
