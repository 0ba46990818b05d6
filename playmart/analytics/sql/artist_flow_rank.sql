WITH RECURSIVE plays AS (
    SELECT DISTINCT userid, sessionid, ts, artist FROM {{play_events}}
    WHERE COLUMNS(['userid', 'sessionid', 'ts', 'artist']) IS NOT NULL
),
artists AS (SELECT artist, count(*) OVER () AS n FROM plays GROUP BY artist),
links AS (
    SELECT artist, target, count(*) / sum(count(*)) OVER (PARTITION BY artist) AS share
    FROM (
        SELECT artist, lead(artist) OVER (PARTITION BY userid, sessionid ORDER BY ts, artist) AS target
        FROM plays
    )
    WHERE artist <> target
    GROUP BY artist, target
),
ranks (iteration, artist, score) AS (
    SELECT 0, artist, 1 / n FROM artists
    UNION ALL
    (
        WITH handed AS (
            SELECT target, fsum(score * coalesce(share, 1)) AS amount
            FROM ranks LEFT JOIN links USING (artist) GROUP BY target
        )
        SELECT
            iteration + 1, artist,
            0.15::DOUBLE / n + 0.85::DOUBLE * (
                coalesce(amount, 0) + coalesce((SELECT amount FROM handed WHERE target IS NULL), 0) / n
            )
        FROM ranks JOIN artists USING (artist) LEFT JOIN handed ON target = artist
        WHERE iteration < 20
    )
)
SELECT artist, score FROM ranks WHERE iteration = 20
