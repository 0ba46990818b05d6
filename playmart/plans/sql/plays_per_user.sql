SELECT user_id, count(*) AS cnt FROM {{play_fact}} GROUP BY ALL
