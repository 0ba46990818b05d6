WITH earlier AS {{dim_songs}},
delivered AS (WITH staging_songs AS (FROM new_songs) FROM {{dim_songs}})
SELECT *, 'kept' AS outcome FROM earlier ANTI JOIN delivered USING (song_id)
UNION ALL
SELECT *, if(song_id IN (SELECT song_id FROM earlier), 'replaced', 'inserted') FROM delivered
