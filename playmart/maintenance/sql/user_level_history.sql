WITH moments AS (
    SELECT userid, ts, min(level) AS level FROM staging_events
    WHERE userid <> '' AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY userid, ts
),
changes AS (FROM moments QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts))
SELECT
    userid AS user_id, (row_number() OVER own)::INTEGER AS period_no, level,
    ts AS valid_from, lead(ts) OVER own AS valid_to
FROM changes
WINDOW own AS (PARTITION BY userid ORDER BY ts)
