-- The play fact of two appending runs once its copies are gone, without its surrogate key.
SELECT * EXCLUDE (run), min(run) AS run_no, count(*) - 1 AS removed
FROM (
    SELECT *, 1 AS run FROM {{play_fact}}
    UNION ALL
    SELECT *, 2 FROM (
        WITH staging_events AS (FROM main.staging_events UNION ALL FROM new_events),
        staging_songs AS (FROM main.staging_songs UNION ALL FROM new_songs)
        FROM {{play_fact}}
    )
)
GROUP BY ALL
