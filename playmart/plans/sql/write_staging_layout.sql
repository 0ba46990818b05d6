WITH played AS (
    SELECT song, count(*) AS n, count(*) FILTER (page = 'NextSong') AS plays
    FROM staging_events GROUP BY song
),
listed AS (SELECT title, count(*) AS n FROM staging_songs GROUP BY title)
SELECT
    coalesce(song, title) AS title, coalesce(played.n, 0) AS event_rows,
    coalesce(plays, 0) AS play_rows, coalesce(listed.n, 0) AS catalog_rows
FROM played FULL JOIN listed ON song IS NOT DISTINCT FROM title
