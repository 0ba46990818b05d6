WITH closed AS (SELECT userid FROM staging_events WHERE page = 'CloseAccount' AND userid <> ''),
kept AS (FROM (FROM staging_events UNION ALL FROM {{unseen_events}}) ANTI JOIN closed USING (userid)),
stored (user_id, is_play) AS (
    SELECT userid, false FROM kept
    UNION ALL
    SELECT user_id, true FROM (WITH staging_events AS (FROM kept) FROM {{play_fact}})
)
SELECT user_id, count(*) FILTER (NOT is_play) AS events, count(*) FILTER (is_play) AS plays
FROM stored
GROUP BY user_id
