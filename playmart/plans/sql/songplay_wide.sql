WITH usual AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_name, artist_location
    FROM staging_songs
    GROUP BY artist_id, artist_name, artist_location
    ORDER BY artist_id, count(*) DESC, artist_name, artist_location
),
calendar AS (SELECT DISTINCT * FROM {{calendar_parts}})
SELECT start_time, user_id, level, song_id, artist_id, artist_name, artist_location, calendar.* EXCLUDE (ts)
FROM {{play_fact}} JOIN usual USING (artist_id) JOIN calendar ON ts = start_time
