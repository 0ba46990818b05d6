SELECT row_number() OVER (ORDER BY cnt DESC, user_id)::INTEGER AS position, user_id, cnt
FROM {{plays_per_user}}
QUALIFY position <= 5
