WITH totals AS (
    SELECT
        epoch_ms(ts)::DATE AS day, level, count(*) AS plays,
        count(DISTINCT nullif(userid, '')) AS listeners,
        coalesce(sum(length::DOUBLE) FILTER (length > 0), 0) AS seconds
    FROM (FROM staging_events UNION FROM new_events)
    WHERE page = 'NextSong' AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, EXISTS (FROM new_events WHERE page = 'NextSong' AND epoch_ms(ts)::DATE = day) AS refreshed
FROM totals
