FROM {{plays_per_user}} ORDER BY cnt DESC, user_id
