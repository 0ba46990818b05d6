-- DuckDB's own edit distance counts bytes, so one edit is spelled out over code points.
WITH near AS (
    SELECT
        u.artist, u.song, u.length, u.plays, s.song_id,
        lower(trim(u.song, ' ')) AS a, lower(trim(s.song, ' ')) AS b,
        abs(u.length::DOUBLE - s.length::DOUBLE) AS difference
    FROM {{unmatched_tracks}} AS u
    JOIN {{matchable_songs}} AS s ON lower(trim(u.artist, ' ')) = lower(trim(s.artist, ' '))
    WHERE difference <= 2 AND abs(length(a) - length(b)) <= 1
)
SELECT DISTINCT ON (artist, song, length)
    artist, song, length, song_id, (a <> b)::INTEGER AS title_edits, plays
FROM near
WHERE a = b OR list_bool_or([
    a[:i - 1] = b[:i - 1] AND (a[i + 1:] = b[i + 1:] OR a[i:] = b[i + 1:] OR a[i + 1:] = b[i:])
    FOR i IN range(1, length(a) + 2)
])
ORDER BY artist, song, length, title_edits, difference, song_id
