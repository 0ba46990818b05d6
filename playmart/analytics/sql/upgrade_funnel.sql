WITH RECURSIVE steps (step_no, page) AS (
    VALUES (1, 'NextSong'), (2, 'Advert'), (3, 'Upgrade'), (4, 'SubmitUpgrade')
),
reached (step_no, userid, since, wait) AS (
    SELECT 1, userid, min(ts), NULL::BIGINT FROM {{play_events}}
    WHERE userid <> '' AND ts IS NOT NULL AND level = 'free' GROUP BY userid
    UNION ALL
    SELECT steps.step_no, e.userid, min(ts), min(ts - since)
    FROM reached
    JOIN steps ON steps.step_no = reached.step_no + 1
    JOIN staging_events AS e ON e.userid = reached.userid AND e.page = steps.page AND ts >= since
    GROUP BY steps.step_no, e.userid
)
SELECT
    step_no, page, count(userid) AS listeners,
    count(userid) / nullif(lag(count(userid)) OVER (ORDER BY step_no), 0) AS conversion,
    median(wait::DOUBLE) AS median_ms
FROM steps LEFT JOIN reached USING (step_no)
GROUP BY step_no, page
