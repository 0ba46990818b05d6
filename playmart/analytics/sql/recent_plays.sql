SELECT
    userid AS user_id,
    row_number() OVER (PARTITION BY userid ORDER BY max(ts) DESC, artist, song)::INTEGER AS position,
    artist, song, max(ts) AS last_played, count(DISTINCT ts) AS times_played
FROM {{play_events}}
WHERE userid <> '' AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY userid, artist, song
QUALIFY position <= 10
