WITH first_run AS {{warehouse_counts}},
both_deliveries AS (
    WITH staging_events AS (FROM main.staging_events UNION ALL FROM new_events),
    staging_songs AS (FROM main.staging_songs UNION ALL FROM new_songs)
    FROM {{warehouse_counts}}
)
SELECT 1 AS run_no, * FROM first_run
UNION ALL
SELECT
    2, table_name,
    b.row_count + if(table_name LIKE 'staging%', 0, a.row_count),
    b.key_count + if(table_name = 'songplay', a.key_count, 0)
FROM first_run AS a JOIN both_deliveries AS b USING (table_name)
