WITH stored (table_name, user_id) AS (
    SELECT 'staging_events', userid FROM staging_events
    UNION ALL SELECT 'songplay', user_id FROM {{play_fact}}
    UNION ALL SELECT 'users', user_id FROM {{dim_users}}
),
closed AS (SELECT DISTINCT userid FROM staging_events WHERE page = 'CloseAccount' AND userid <> '')
SELECT
    name AS table_name, count(stored.table_name) AS rows_before,
    rows_before - count(userid) AS rows_after, count(DISTINCT userid) AS accounts
FROM unnest(['staging_events', 'songplay', 'users']) AS tables (name)
LEFT JOIN stored ON stored.table_name = name
LEFT JOIN closed ON userid = user_id
GROUP BY name
