SELECT
    (slot // 24)::INTEGER AS weekday, (slot % 24)::INTEGER AS hour, count(user_id) AS plays,
    count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT user_id) AS users
FROM range(168) AS week (slot)
LEFT JOIN (SELECT *, epoch_ms(start_time // 1000 * 1000) AS moment FROM {{play_fact}})
    ON slot = dayofweek(moment) * 24 + hour(moment)
GROUP BY slot
