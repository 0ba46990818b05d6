-- All the pairs of which approx_similar_listeners finds nearly every one.
WITH tracks AS (
    SELECT userid, artist, song, count(*) OVER (PARTITION BY userid) AS n
    FROM {{play_events}}
    WHERE userid <> '' AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY userid, artist, song
    QUALIFY n >= 10
)
SELECT
    a.userid AS user_a, b.userid AS user_b, count(*) AS shared_tracks,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM tracks AS a JOIN tracks AS b ON a.artist = b.artist AND a.song = b.song AND a.userid < b.userid
GROUP BY a.userid, b.userid, a.n, b.n
HAVING similarity >= 0.5
