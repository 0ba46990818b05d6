-- The fact rows that a backfill adds, without their surrogate key.
WITH waiting AS (FROM staging_events ANTI JOIN {{matchable_songs}} USING (artist, song, length))
FROM (WITH staging_events AS (FROM waiting), staging_songs AS (FROM new_songs) FROM {{play_fact}})
