-- Every record that is not blank, with its first fault; reason is null for a good record.
WITH cells AS (
    SELECT
        *,
        json_extract_string(body, '$.' || json_key) AS cell,
        regexp_full_match(cell, '[+-]?\d+') AS whole,
        regexp_full_match(cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AS numeral
    FROM {{raw_records}} JOIN {{expected_keys}} USING (source)
    WHERE NOT blank
)
SELECT DISTINCT ON (source, file_path, line_no)
    source, file_path, line_no, body,
    CASE
        WHEN body IS NULL THEN 'syntax'
        WHEN cell IS NULL THEN NULL
        WHEN json_key IN ('itemInSession', 'status', 'num_songs')
            THEN if(whole AND try_cast(cell AS INTEGER) IS NOT NULL, NULL, 'type')
        WHEN json_key IN ('sessionId', 'ts')
            THEN if(whole AND try_cast(cell AS BIGINT) IS NOT NULL, NULL, 'type')
        WHEN json_key IN ('length', 'duration', 'artist_latitude', 'artist_longitude')
            THEN if(numeral AND isfinite(try_cast(cell AS FLOAT)), NULL, 'type')
        WHEN json_key = 'registration'
            THEN if(numeral AND isfinite(try_cast(cell AS DOUBLE)), NULL, 'type')
        WHEN strlen(cell) > if(json_key = 'userAgent', 65535, 1024) THEN 'width'
    END AS reason,
    if(reason IN ('type', 'width'), lower(json_key), NULL) AS column_name
FROM cells
ORDER BY source, file_path, line_no, reason IS NULL, position
