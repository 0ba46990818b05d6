SELECT
    year(epoch_ms(start_time))::INTEGER AS year, month(epoch_ms(start_time))::INTEGER AS month,
    count(*) AS row_count, count(DISTINCT user_id) AS users, count(DISTINCT song_id) AS songs,
    min(start_time) AS first_start, max(start_time) AS last_start
FROM {{play_fact}}
GROUP BY ALL
