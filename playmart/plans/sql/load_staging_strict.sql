SELECT
    source,
    if(source = 'events', file_path, regexp_extract(file_path, '^(.*)/', 1)) AS prefix,
    count(*) FILTER (NOT blank) AS records,
    count(reason) AS bad_records,
    if(bad_records > 0, 'failed', 'loaded') AS status,
    if(bad_records > 0, 0, records) AS rows_stored
FROM {{raw_records}} LEFT JOIN {{checked_records}} USING (source, file_path, line_no)
GROUP BY source, prefix
