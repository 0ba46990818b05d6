SELECT * EXCLUDE (last_ts) FROM {{newest_user_states}} WHERE user_id IS NOT NULL
