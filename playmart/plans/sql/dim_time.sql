SELECT DISTINCT * RENAME (ts AS start_time)
FROM {{calendar_parts}}
WHERE ts IN (SELECT ts FROM {{play_events}})
