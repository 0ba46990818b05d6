WITH earlier AS {{usual_artist_details}},
delivered AS (WITH staging_songs AS (FROM new_songs) FROM {{usual_artist_details}}),
merged AS (
    SELECT
        artist_id, coalesce(d.name, e.name) AS name, coalesce(d.location, e.location) AS location,
        coalesce(d.latitude, e.latitude) AS latitude, coalesce(d.longitude, e.longitude) AS longitude
    FROM earlier AS e FULL JOIN delivered AS d USING (artist_id)
)
SELECT
    merged.*,
    CASE
        WHEN earlier.artist_id IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM merged THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM merged LEFT JOIN earlier ON merged.artist_id = earlier.artist_id
