SELECT position, first_name, last_name, cnt FROM {{top_k}} JOIN {{dim_users}} USING (user_id)
