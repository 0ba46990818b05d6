SELECT
    userid AS user_id, sessionid AS session_id, min(ts) AS start_time, max(ts) AS end_time,
    count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
    coalesce(sum(length::DOUBLE) FILTER (page = 'NextSong' AND length > 0), 0) AS song_seconds,
    first(page ORDER BY ts, iteminsession, page) AS entry_page,
    last(page ORDER BY ts, iteminsession, page) AS exit_page
FROM (SELECT DISTINCT * FROM staging_events)
WHERE userid <> '' AND sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid, sessionid
