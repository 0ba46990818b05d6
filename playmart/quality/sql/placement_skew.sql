WITH placed (table_name, key_value) AS (
    SELECT 'staging_events', song FROM staging_events
    UNION ALL SELECT 'staging_songs', title FROM staging_songs
    UNION ALL SELECT 'songplay', user_id FROM {{play_fact}}
)
SELECT
    table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, key_value)::INTEGER AS position,
    key_value, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM placed
GROUP BY table_name, key_value
QUALIFY position <= 3
