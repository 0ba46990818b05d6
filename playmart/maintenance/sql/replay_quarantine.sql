WITH offers AS (SELECT DISTINCT * FROM repaired_records),
good_offers AS (
    WITH event_lines AS (
        SELECT '' AS file_path, repair_id AS line_no, raw_text AS raw_line
        FROM offers WHERE source = 'events'
    ),
    song_files AS (SELECT repair_id::VARCHAR AS file_path, raw_text FROM offers WHERE source = 'songs')
    SELECT if(source = 'events', line_no, try_cast(file_path AS BIGINT)) AS repair_id
    FROM {{checked_records}} WHERE reason IS NULL
),
latest AS (
    SELECT DISTINCT ON (source, file_path, line_no) *
    FROM offers SEMI JOIN good_offers USING (repair_id)
    ORDER BY source, file_path, line_no, repair_id DESC
),
records AS (
    SELECT
        source, file_path, line_no,
        CASE
            WHEN reason IS NULL THEN 'loaded' WHEN repair_id IS NULL THEN 'quarantined' ELSE 'repaired'
        END AS outcome,
        if(reason IS NULL, NULL, repair_id) AS applied,
        if(reason IS NULL, body, raw_text) AS stored
    FROM {{checked_records}} LEFT JOIN latest USING (source, file_path, line_no)
)
SELECT
    source, file_path, line_no, outcome, applied AS repair_id,
    stored ->> if(source = 'events', 'artist', 'artist_name') AS artist,
    stored ->> if(source = 'events', 'song', 'title') AS title,
    try_cast(stored ->> if(source = 'events', 'length', 'duration') AS FLOAT) AS seconds,
    if(source = 'events', try_cast(stored ->> 'ts' AS BIGINT), NULL) AS ts
FROM records
