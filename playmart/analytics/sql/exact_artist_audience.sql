-- What approx_artist_audience estimates.
SELECT artist_id, month, count(*) AS plays, count(DISTINCT user_id) AS users
FROM (SELECT *, date_trunc('month', epoch_ms(start_time))::DATE AS month FROM {{play_fact}})
GROUP BY artist_id, ROLLUP (month)
