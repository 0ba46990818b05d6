SELECT user_id, first_name, last_name, cnt FROM {{dim_users}} JOIN {{plays_per_user}} USING (user_id)
