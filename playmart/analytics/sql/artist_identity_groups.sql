WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM staging_songs WHERE artist_id <> ''
),
reach (artist_id, other) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT reach.artist_id, b.artist_id
    FROM reach JOIN credits AS a ON a.artist_id = reach.other JOIN credits AS b ON a.name = b.name
)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY artist_id
