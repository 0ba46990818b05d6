-- The catalogue rows that exceed no declared width.
FROM staging_songs WHERE coalesce(strlen(COLUMNS(*)::VARCHAR), 0) <= 1024
