WITH credited AS (
    SELECT
        *,
        (
            SELECT first(userid ORDER BY ts, userid) FROM staging_events
            WHERE userid <> '' AND sessionid = e.sessionid AND ts >= e.ts
        ) AS next_user,
        (
            SELECT first(userid ORDER BY ts DESC, userid) FROM staging_events
            WHERE userid <> '' AND sessionid = e.sessionid AND ts < e.ts
        ) AS previous_user
    FROM staging_events AS e
    WHERE sessionid IS NOT NULL AND ts IS NOT NULL AND coalesce(userid, '') = ''
)
SELECT
    sessionid AS session_id, ts, page, coalesce(next_user, previous_user) AS user_id,
    CASE WHEN next_user IS NOT NULL THEN 'next' WHEN previous_user IS NOT NULL THEN 'previous' ELSE 'none' END
        AS basis
FROM credited
