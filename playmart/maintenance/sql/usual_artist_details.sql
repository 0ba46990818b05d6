-- Per artist, the commonest known name, location and pair of coordinates.
WITH credits AS {{artist_credits}},
names AS (
    SELECT DISTINCT ON (artist_id) artist_id, name FROM credits WHERE name <> ''
    GROUP BY artist_id, name ORDER BY artist_id, count(*) DESC, name
),
homes AS (
    SELECT DISTINCT ON (artist_id) artist_id, location FROM credits WHERE location <> ''
    GROUP BY artist_id, location ORDER BY artist_id, count(*) DESC, location
),
places AS (
    SELECT DISTINCT ON (artist_id) artist_id, latitude, longitude FROM credits
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY artist_id, latitude, longitude ORDER BY artist_id, count(*) DESC, latitude, longitude
)
FROM (SELECT DISTINCT artist_id FROM credits WHERE artist_id IS NOT NULL)
LEFT JOIN names USING (artist_id) LEFT JOIN homes USING (artist_id) LEFT JOIN places USING (artist_id)
