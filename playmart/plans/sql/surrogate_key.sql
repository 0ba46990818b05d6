WITH staging_events AS (FROM main.staging_events UNION ALL FROM new_events)
SELECT 'songplay' AS table_name, count(*) AS row_count, count(*) AS key_count FROM {{play_fact}}
