WITH usual AS (
    SELECT DISTINCT ON (artist_id) artist_id, name
    FROM {{artist_credits}}
    GROUP BY artist_id, name
    ORDER BY artist_id, count(*) DESC, name
)
SELECT artist_id, name, count(*) AS plays
FROM {{play_fact}} JOIN usual USING (artist_id)
GROUP BY artist_id, name
