SELECT users.level, count(DISTINCT user_id) AS users, count(*) AS plays
FROM {{play_fact}} JOIN {{dim_users}} AS users USING (user_id)
GROUP BY users.level
