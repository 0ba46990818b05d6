WITH shared AS (
    SELECT
        song AS title, artist AS artist_name, length AS duration, count(*) AS catalog_rows,
        count(DISTINCT song_id) AS song_ids, min(song_id) AS first_song_id
    FROM {{matchable_songs}}
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT shared.*, count(ts) AS plays, count(ts) * (catalog_rows - 1) AS surplus_rows
FROM shared LEFT JOIN {{complete_plays}} ON song = title AND artist = artist_name AND length = duration
GROUP BY title, artist_name, duration, catalog_rows, song_ids, first_song_id
