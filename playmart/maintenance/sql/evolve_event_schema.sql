SELECT
    load_no, page, trial_group, first_tag, offline,
    count(*) AS events, count(DISTINCT nullif(userid, '')) AS listeners
FROM (
    SELECT
        2 AS load_no,
        body ->> 'page' AS page,
        body ->> 'userId' AS userid,
        if(json_type(body, '$.trial.group') = 'VARCHAR', body ->> '$.trial.group', NULL) AS trial_group,
        if(json_type(body, '$.tags[0]') = 'VARCHAR', body ->> '$.tags[0]', NULL) AS first_tag,
        if(json_type(body, '$.offline') = 'BOOLEAN', (body ->> '$.offline') = 'true', NULL) AS offline
    FROM {{checked_records}}
    WHERE source = 'events' AND reason IS NULL
    UNION ALL BY NAME
    SELECT 1 AS load_no, page, userid FROM staging_events
)
GROUP BY ALL
