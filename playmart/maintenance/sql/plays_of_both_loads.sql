-- The play fact after the second load, without its surrogate key.
SELECT *, 1 AS load_no FROM {{play_fact}}
UNION ALL
SELECT *, 2 FROM (WITH staging_events AS {{unseen_events}} FROM {{play_fact}})
