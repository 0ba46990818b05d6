WITH plays AS (
    SELECT DISTINCT userid, sessionid, ts, iteminsession, artist, song, length FROM {{play_events}}
),
timed AS (
    SELECT
        *,
        lead(ts) OVER (PARTITION BY userid, sessionid ORDER BY ts, iteminsession, artist, song, length) - ts
            AS heard_ms
    FROM plays
    WHERE COLUMNS(*) IS NOT NULL AND userid <> '' AND length > 0
)
SELECT
    artist, song, count(*) AS plays, count(heard_ms) AS followed,
    count(*) FILTER (heard_ms < 500 * length::DOUBLE) AS skipped,
    skipped / nullif(followed, 0) AS skip_rate
FROM timed
GROUP BY artist, song
