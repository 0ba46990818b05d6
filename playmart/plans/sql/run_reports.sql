SELECT 'top_users' AS section, position, first_name AS name, last_name, cnt FROM {{top_users}}
UNION ALL
SELECT 'top_locations', position, location, NULL, cnt FROM {{top_locations}}
