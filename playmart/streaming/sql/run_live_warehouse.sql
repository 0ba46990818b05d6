WITH merged AS MATERIALIZED (FROM staging_events UNION ALL FROM {{unseen_events}}),
streamed AS MATERIALIZED (FROM merged UNION ALL FROM {{load_event_logs}}),
purged AS MATERIALIZED (
    FROM streamed
    ANTI JOIN (SELECT userid FROM streamed WHERE page = 'CloseAccount' AND userid != '') USING (userid)
),
after_stream AS MATERIALIZED (WITH staging_events AS (FROM streamed) FROM {{warehouse_summary}})
SELECT 1 AS phase_no, * FROM {{warehouse_summary}}
UNION ALL SELECT 2, * FROM (WITH staging_events AS (FROM merged) FROM {{warehouse_summary}})
UNION ALL SELECT 3, * FROM after_stream
UNION ALL SELECT 4, * FROM after_stream WHERE section = 'rows' AND name = 'time'
UNION ALL
SELECT 4, * FROM (WITH staging_events AS (FROM purged) FROM {{warehouse_summary}})
WHERE NOT (section = 'rows' AND name = 'time')
