SELECT DISTINCT ON (r.userid, r.sessionid, r.ts, r.page)
    r.userid AS user_id, r.sessionid AS session_id, r.ts, r.page, p.ts AS play_time, p.artist, p.song
FROM staging_events AS r
LEFT JOIN (FROM {{play_events}} WHERE artist IS NOT NULL AND song IS NOT NULL) AS p
    ON p.userid = r.userid AND p.sessionid = r.sessionid AND p.ts BETWEEN r.ts - 900000 AND r.ts
WHERE r.userid <> '' AND r.sessionid IS NOT NULL AND r.ts IS NOT NULL
    AND r.page IN ('Like', 'Dislike', 'AddToPlaylist')
ORDER BY r.userid, r.sessionid, r.ts, r.page, p.ts DESC, p.artist, p.song
