SELECT DISTINCT song_id, title, artist_id, year_no AS year, duration::DOUBLE AS duration
FROM {{dated_catalogue}}
WHERE song_id IS NOT NULL AND NOT bad_year
