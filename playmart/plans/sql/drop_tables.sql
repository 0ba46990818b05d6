SELECT table_name, if(table_name LIKE 'staging%', row_count, NULL) AS rows_dropped, false AS remains
FROM {{warehouse_counts}}
