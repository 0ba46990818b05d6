-- All raw records of both sources; body is null unless the record is exactly one JSON object.
-- DuckDB also accepts NaN, Infinity and trailing commas, so those are sought outside the strings.
SELECT
    *,
    NOT regexp_matches(record, '[^\s\pZ]') AS blank,
    CASE
        WHEN regexp_matches(regexp_replace(record, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]')
            THEN NULL
        WHEN json_valid(record) THEN if(json_type(record) = 'OBJECT', record, NULL)
    END AS body
FROM (
    SELECT 'events' AS source, file_path, line_no, raw_line AS record FROM event_lines
    UNION ALL SELECT 'songs', file_path, 1, raw_text FROM song_files
)
