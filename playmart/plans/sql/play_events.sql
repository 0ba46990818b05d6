SELECT * FROM staging_events WHERE page = 'NextSong'
