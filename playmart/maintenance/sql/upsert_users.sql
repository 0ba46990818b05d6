WITH earlier AS {{dim_users}},
merged AS (
    WITH staging_events AS (FROM main.staging_events UNION ALL FROM new_events)
    FROM {{stream_upsert_users}}
)
SELECT
    merged.*,
    CASE
        WHEN earlier.user_id IS NULL THEN 'inserted'
        WHEN (earlier.first_name, earlier.last_name, earlier.gender, earlier.level)
            IS DISTINCT FROM (merged.first_name, merged.last_name, merged.gender, merged.level)
            THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM merged LEFT JOIN earlier ON merged.user_id = earlier.user_id
