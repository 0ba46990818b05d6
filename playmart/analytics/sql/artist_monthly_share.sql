WITH plays AS (
    SELECT DISTINCT start_time, user_id, artist_id, date_trunc('month', epoch_ms(start_time))::DATE AS month
    FROM {{play_fact}}
),
weighed AS (
    SELECT
        *,
        1 / count(*) OVER (PARTITION BY month, user_id) AS unit,
        count(*) OVER (PARTITION BY month) AS month_plays,
        count(DISTINCT user_id) OVER (PARTITION BY month) AS month_users
    FROM plays
)
SELECT
    month, artist_id, count(*) AS plays, count(*) / month_plays AS pooled_share,
    fsum(unit) / month_users AS per_user_share
FROM weighed
GROUP BY month, artist_id, month_plays, month_users
