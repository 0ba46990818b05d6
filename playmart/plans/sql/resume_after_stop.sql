SELECT table_name, if(table_name IN ('songplay', 'users'), 1, 2) AS finished_in_run, row_count, key_count
FROM {{build_star}}
