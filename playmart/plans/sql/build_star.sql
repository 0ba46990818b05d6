SELECT 'songplay' AS table_name, count(*) AS row_count, count(*) AS key_count FROM {{play_fact}}
UNION ALL SELECT 'users', count(*), count(DISTINCT user_id) FROM {{dim_users}}
UNION ALL SELECT 'songs', count(*), count(DISTINCT song_id) FROM {{dim_songs}}
UNION ALL SELECT 'artists', count(*), count(DISTINCT artist_id) FROM {{dim_artists}}
UNION ALL SELECT 'time', count(*), count(DISTINCT start_time) FROM {{dim_time}}
