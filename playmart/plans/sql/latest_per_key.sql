FROM {{newest_user_states}}
