SELECT * FROM staging_songs
