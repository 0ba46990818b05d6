SELECT
    user_id, count(start_time) AS plays, count(DISTINCT location) AS locations,
    count(DISTINCT song_id) FILTER (song_id IN (SELECT song_id FROM {{dim_songs}})) AS songs
FROM {{dim_users}} LEFT JOIN {{play_fact}} USING (user_id)
GROUP BY user_id
