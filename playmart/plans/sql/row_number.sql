SELECT userid AS user_id, ts, row_number() OVER newest_first AS row_num
FROM staging_events
WINDOW newest_first AS (PARTITION BY userid ORDER BY ts DESC NULLS FIRST)
