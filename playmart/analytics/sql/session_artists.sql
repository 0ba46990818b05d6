-- One row per numbered session of a signed-in listener and artist heard in it.
SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, session_id) AS session_no, artist_id
FROM {{play_fact}}
WHERE user_id <> '' AND session_id IS NOT NULL
