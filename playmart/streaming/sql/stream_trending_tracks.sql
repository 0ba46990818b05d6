WITH plays AS (
    SELECT artist, song, (floor(ts / 21600000)::BIGINT - unnest([0, 1, 2, 3])) * 21600000 AS period_start
    FROM {{play_events}}
    WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
)
SELECT
    period_start,
    row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, artist, song)::INTEGER AS position,
    artist, song, count(*) AS plays
FROM plays
GROUP BY period_start, artist, song
QUALIFY position <= 10
