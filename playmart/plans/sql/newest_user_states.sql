SELECT DISTINCT ON (userid)
    userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts
FROM staging_events
ORDER BY userid, ts DESC NULLS FIRST, level, firstname, lastname, gender
