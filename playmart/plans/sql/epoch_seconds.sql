SELECT ts, ts // 1000 AS seconds FROM staging_events
