SELECT start_time, user_id, artist, song, length, song_id, artist_id
FROM {{project_rename}} LEFT JOIN {{matchable_songs}} USING (artist, song, length)
