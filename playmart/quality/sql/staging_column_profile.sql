WITH declared AS (
    SELECT 'staging_events' AS table_name, column_name, column_type, (SELECT count(*) FROM staging_events) AS n
    FROM (DESCRIBE staging_events)
    UNION ALL
    SELECT 'staging_songs', column_name, column_type, (SELECT count(*) FROM staging_songs)
    FROM (DESCRIBE staging_songs)
),
cells (table_name, column_name, cell) AS (
    SELECT 'staging_events', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM staging_events) ON COLUMNS(*))
    UNION ALL
    SELECT 'staging_songs', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM staging_songs) ON COLUMNS(*))
),
typed AS (
    SELECT
        *, column_type = 'VARCHAR' AS is_text,
        CASE column_type
            WHEN 'VARCHAR' THEN NULL WHEN 'FLOAT' THEN cell::FLOAT::DOUBLE ELSE cell::DOUBLE
        END AS amount
    FROM declared LEFT JOIN cells USING (table_name, column_name)
)
SELECT
    table_name, column_name, n AS row_count, n - count(cell) AS null_count,
    count(DISTINCT if(amount = 0, '0', cell)) AS distinct_count,
    if(is_text, count(*) FILTER (cell = ''), NULL) AS empty_count,
    if(is_text, max(strlen(cell)), NULL)::INTEGER AS max_bytes,
    min(amount) AS min_value, max(amount) AS max_value
FROM typed
GROUP BY table_name, column_name, n, is_text
