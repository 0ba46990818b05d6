SELECT
    artist_id, artist_name AS name, artist_location AS location,
    artist_latitude::DOUBLE AS latitude, artist_longitude::DOUBLE AS longitude
FROM staging_songs
