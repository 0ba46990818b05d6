SELECT
    try_cast(body ->> 'num_songs' AS INTEGER) AS num_songs,
    body ->> 'artist_id' AS artist_id,
    try_cast(body ->> 'artist_latitude' AS FLOAT) AS artist_latitude,
    try_cast(body ->> 'artist_longitude' AS FLOAT) AS artist_longitude,
    body ->> 'artist_location' AS artist_location,
    body ->> 'artist_name' AS artist_name,
    body ->> 'song_id' AS song_id,
    body ->> 'title' AS title,
    try_cast(body ->> 'duration' AS FLOAT) AS duration,
    body ->> 'year' AS year
FROM {{checked_records}}
WHERE source = 'songs' AND reason IS NULL
