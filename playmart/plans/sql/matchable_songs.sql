-- The catalogue rows that have both ids, with the match key named as in the log.
SELECT artist_name AS artist, title AS song, duration AS length, song_id, artist_id
FROM {{identified_songs}}
