-- The events that exceed no declared width.
FROM staging_events
WHERE coalesce(strlen(COLUMNS(* EXCLUDE (useragent))::VARCHAR), 0) <= 1024
    AND coalesce(strlen(useragent), 0) <= 65535
