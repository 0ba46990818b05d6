WITH listed AS {{matchable_songs}},
missing AS (
    SELECT artist, song, length, count(*) AS plays, count(DISTINCT nullif(userid, '')) AS listeners
    FROM {{play_events}} ANTI JOIN listed USING (artist, song, length)
    GROUP BY ALL
)
SELECT
    artist, song, length,
    CASE
        WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'incomplete'
        WHEN EXISTS (FROM listed WHERE artist = missing.artist AND song = missing.song) THEN 'other_duration'
        WHEN EXISTS (FROM listed WHERE artist = missing.artist) THEN 'unknown_title'
        ELSE 'unknown_artist'
    END AS reason,
    plays, listeners
FROM missing
