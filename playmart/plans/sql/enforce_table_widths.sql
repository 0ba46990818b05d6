WITH offered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *
    FROM (
        SELECT 1 AS load_no, 'staging_events' AS table_name, to_json(r) AS body FROM staging_events AS r
        UNION ALL SELECT 1, 'staging_songs', to_json(r) FROM staging_songs AS r
        UNION ALL SELECT 2, 'staging_events', to_json(r) FROM new_events AS r
        UNION ALL SELECT 2, 'staging_songs', to_json(r) FROM new_songs AS r
    )
),
texts AS (
    SELECT table_name, column_name, if(column_name = 'useragent', 65535, 1024) AS width
    FROM information_schema.columns
    WHERE table_name IN ('staging_events', 'staging_songs') AND data_type = 'VARCHAR'
),
cells AS (
    SELECT
        load_no, table_name, column_name,
        strlen(body ->> column_name) AS bytes,
        coalesce(bool_or(bytes > width) OVER (PARTITION BY row_id), false) AS refused
    FROM offered JOIN texts USING (table_name)
)
SELECT
    loads.load_no, table_name, column_name,
    count(*) FILTER (cells.load_no = loads.load_no AND bytes > width) AS too_wide,
    (max(bytes) FILTER (cells.load_no <= loads.load_no AND NOT refused))::INTEGER AS max_bytes,
    count(*) FILTER (cells.load_no <= loads.load_no AND NOT refused) AS rows_stored,
    count(*) FILTER (cells.load_no <= loads.load_no AND refused) AS rows_quarantined
FROM texts LEFT JOIN cells USING (table_name, column_name), (VALUES (1), (2)) AS loads (load_no)
GROUP BY ALL
