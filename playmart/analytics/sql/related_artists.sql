WITH heard AS (SELECT *, count(*) OVER (PARTITION BY artist_id) AS sessions FROM {{session_artists}}),
pairs AS (
    SELECT
        a.artist_id, b.artist_id AS related_id, count(*) AS shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM heard AS a JOIN heard AS b ON a.session_no = b.session_no AND a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions
    HAVING count(*) >= 3
)
SELECT
    artist_id,
    row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, related_id)::INTEGER AS position,
    related_id, shared_sessions, similarity
FROM pairs
QUALIFY position <= 10
