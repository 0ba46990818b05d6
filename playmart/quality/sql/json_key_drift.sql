WITH members AS (SELECT source, file_path, body, unnest(json_keys(body)) AS json_key FROM {{raw_records}})
SELECT
    source, json_key,
    CASE json_type(body, '$."' || json_key || '"')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS json_type,
    count(*) AS records, min(file_path) AS first_file, position IS NOT NULL AS expected
FROM members LEFT JOIN {{expected_keys}} USING (source, json_key)
GROUP BY ALL
