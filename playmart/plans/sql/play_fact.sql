-- The play fact without its surrogate key.
SELECT * FROM {{matched_pairs}} WHERE start_time IS NOT NULL AND user_id IS NOT NULL
