SELECT * FROM {{artist_versions}} WHERE artist_id IS NOT NULL
