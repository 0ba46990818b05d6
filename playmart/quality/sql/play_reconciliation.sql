WITH plays AS (
    SELECT
        epoch_ms(ts)::DATE AS day,
        ts IS NOT NULL AND userid IS NOT NULL AS storable,
        (
            SELECT count(*) FROM {{matchable_songs}} AS s
            WHERE s.artist = p.artist AND s.song = p.song AND s.length = p.length
        ) AS matches
    FROM {{play_events}} AS p
)
SELECT
    day, count(*) AS plays,
    count(*) FILTER (matches = 0) AS unmatched,
    count(*) FILTER (matches > 0 AND NOT storable) AS rejected,
    count(*) FILTER (matches = 1 AND storable) AS matched_once,
    count(*) FILTER (matches > 1 AND storable) AS matched_many,
    sum(if(storable, matches, 0))::BIGINT AS fact_rows,
    count(*) FILTER (matches > 0) / count(*) AS match_rate
FROM plays
GROUP BY day
