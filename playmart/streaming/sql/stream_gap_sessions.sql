WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800000 AS after_silence
    FROM staging_events WHERE userid <> '' AND ts IS NOT NULL
),
numbered AS (
    SELECT *, sum(if(after_silence, 1, 0)) OVER (PARTITION BY userid ORDER BY ts) AS visit_no FROM marked
)
SELECT
    userid AS user_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS plays
FROM numbered
GROUP BY userid, visit_no
