WITH staging_events AS (FROM new_events),
staging_songs AS (FROM new_songs),
faults (step_no, table_name, bad_rows) AS (
    SELECT 1, 'songplay', count(*)
    FROM {{play_events}} SEMI JOIN {{matchable_songs}} USING (artist, song, length)
    WHERE ts IS NULL OR userid IS NULL
    UNION ALL SELECT 2, 'users', count(*) FROM staging_events WHERE userid IS NULL
    UNION ALL SELECT 3, 'songs', count(*) FROM {{dated_catalogue}} WHERE song_id IS NULL OR bad_year
    UNION ALL SELECT 4, 'artists', count(*) FROM staging_songs WHERE artist_id IS NULL
    UNION ALL SELECT 5, 'time', count(*) FROM {{play_events}} WHERE ts IS NULL
)
SELECT
    step_no, table_name, if(bad_rows > 0, 'failed', 'done') AS status, bad_rows,
    if(bad_rows > 0, 0, row_count) AS row_count
FROM faults JOIN {{build_star}} USING (table_name)
