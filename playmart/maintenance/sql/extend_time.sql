WITH earlier AS {{dim_time}},
delivered AS (WITH staging_events AS (FROM new_events) FROM {{dim_time}})
SELECT *, 1 AS load_no FROM earlier
UNION ALL
SELECT *, 2 FROM delivered ANTI JOIN earlier USING (start_time)
