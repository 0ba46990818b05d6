WITH plays AS (
    SELECT ts, ts + floor(length::DOUBLE) * 1000 AS until
    FROM (SELECT DISTINCT * FROM {{play_events}}) WHERE ts IS NOT NULL AND length >= 1
),
moments AS (
    SELECT moment, starts, count(*) AS running
    FROM (SELECT ts AS moment, count(*) AS starts FROM plays GROUP BY ts)
    JOIN plays ON ts <= moment AND moment < until
    GROUP BY moment, starts
)
SELECT
    epoch_ms(moment)::DATE AS day, sum(starts)::BIGINT AS plays, max(running) AS peak,
    first(moment ORDER BY running DESC, moment) AS peak_time
FROM moments
GROUP BY day
