SELECT
    grouping(month, level, location)::INTEGER AS totaled, month, level, location, count(*) AS plays,
    count(DISTINCT user_id) AS users, count(DISTINCT artist_id) AS artists
FROM (SELECT *, date_trunc('month', epoch_ms(start_time))::DATE AS month FROM {{play_fact}})
GROUP BY CUBE (month, level, location)
HAVING count(*) > 0
