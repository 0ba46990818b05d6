WITH songs AS (
    SELECT song_id, min(year_no) FILTER (year_no > 0) // 10 * 10 AS decade
    FROM {{dated_catalogue}} WHERE song_id IS NOT NULL GROUP BY song_id
)
SELECT
    decade, count(DISTINCT song_id) AS songs,
    count(*) FILTER (start_time IS NULL) AS unplayed_songs, count(start_time) AS plays
FROM songs LEFT JOIN {{play_fact}} USING (song_id)
GROUP BY decade
