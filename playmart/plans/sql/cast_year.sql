SELECT song_id, year AS year_text, year_no AS year, bad_year AS rejected FROM {{dated_catalogue}}
