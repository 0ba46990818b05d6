WITH stored_events AS {{fitting_events}},
stored_songs AS {{fitting_songs}}
SELECT
    'staging_events' AS table_name,
    count(*) AS rows_stored,
    (SELECT count(*) FROM staging_events) - count(*) AS rows_quarantined
FROM stored_events
UNION ALL
SELECT 'staging_songs', count(*), (SELECT count(*) FROM staging_songs) - count(*) FROM stored_songs
UNION ALL
SELECT 'songplay', count(start_time || user_id), count(*) - count(start_time || user_id)
FROM (
    WITH staging_events AS (FROM stored_events), staging_songs AS (FROM stored_songs)
    FROM {{matched_pairs}}
)
