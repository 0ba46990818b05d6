SELECT
    load_no, source, file_path,
    count(*) - count(reason) AS rows_stored,
    count(reason) AS quarantined
FROM (VALUES
    (1, 'events', 'logs/2021/02/2021-02-08-c0000.json'),
    (2, 'events', 'logs/2021/02/2021-02-1'),
    (3, 'events', ''),
    (4, 'songs', 'catalog/A/'),
    (5, 'songs', 'Catalog'),
    (6, 'songs', '')
) AS loads (load_no, source, prefix)
JOIN {{checked_records}} USING (source)
WHERE starts_with(file_path, prefix)
GROUP BY load_no, source, file_path
