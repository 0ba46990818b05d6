WITH RECURSIVE heard AS (SELECT *, max(session_no) OVER () AS n FROM {{session_artists}}),
held (session_no, members, n) AS (
    SELECT session_no, [artist_id], n FROM heard
    UNION ALL
    SELECT session_no, list_append(members, artist_id), held.n
    FROM held JOIN heard USING (session_no)
    WHERE len(members) < 4 AND artist_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, artist_id) >= greatest(5, held.n / 2000)
)
SELECT
    array_to_string(members, ',') AS artist_ids, len(members)::INTEGER AS set_size,
    count(*) AS sessions, count(*) / n AS support
FROM held
WHERE len(members) > 1
GROUP BY members, n
