WITH fact AS {{play_fact}},
links (name, partners) AS (
    SELECT 'users', (SELECT count(*) FROM {{dim_users}} WHERE user_id = fact.user_id) FROM fact
    UNION ALL
    SELECT 'songs', (SELECT count(*) FROM {{dim_songs}} WHERE song_id = fact.song_id) FROM fact
    UNION ALL
    SELECT 'artists', (SELECT count(*) FROM {{dim_artists}} WHERE artist_id = fact.artist_id) FROM fact
    UNION ALL
    SELECT 'time', (SELECT count(*) FROM {{dim_time}} WHERE start_time = fact.start_time) FROM fact
)
SELECT
    dimension, count(partners) AS fact_rows, count(*) FILTER (partners = 0) AS orphan_rows,
    count(*) FILTER (partners > 1) AS repeated_rows, coalesce(sum(partners), 0)::BIGINT AS joined_rows
FROM unnest(['users', 'songs', 'artists', 'time']) AS dimensions (dimension)
LEFT JOIN links ON name = dimension
GROUP BY dimension
