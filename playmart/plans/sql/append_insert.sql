FROM {{dim_artists}}
UNION ALL
FROM (WITH staging_songs AS (FROM new_songs) FROM {{dim_artists}})
