WITH homes AS (
    SELECT DISTINCT ON (artist_id) artist_id, latitude, longitude
    FROM {{artist_credits}}
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY artist_id, latitude, longitude
    ORDER BY artist_id, count(*) DESC, latitude, longitude
)
SELECT
    (floor(latitude / 5) * 5)::INTEGER AS cell_latitude,
    (floor(longitude / 5) * 5)::INTEGER AS cell_longitude,
    count(*) AS plays, count(DISTINCT artist_id) AS artists, count(DISTINCT user_id) AS users
FROM {{play_fact}} LEFT JOIN homes USING (artist_id)
GROUP BY ALL
