WITH seen AS (
    SELECT userid, ts, level, page, epoch_ms(ts)::DATE AS event_day
    FROM staging_events
    WHERE userid != '' AND ts IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE AS day FROM seen
),
states AS (
    SELECT
        day,
        userid,
        CASE
            WHEN bool_or(page = 'CloseAccount') THEN 'closed'
            WHEN count(level) = 0 THEN 'unknown'
            WHEN arg_min(level, (-ts, level)) = 'paid' THEN 'paying'
            ELSE 'free'
        END AS now
    FROM days JOIN seen ON event_day <= day
    GROUP BY day, userid
),
moves AS (SELECT *, lag(now, 1, 'unknown') OVER (PARTITION BY userid ORDER BY day) AS was FROM states)
SELECT
    day,
    count(*) FILTER (was = 'paying') AS opening,
    count(*) FILTER (was = 'unknown' AND now = 'paying') AS first_seen,
    count(*) FILTER (was = 'free' AND now = 'paying') AS upgraded,
    count(*) FILTER (was = 'paying' AND now = 'free') AS downgraded,
    count(*) FILTER (was = 'paying' AND now = 'closed') AS closed,
    count(*) FILTER (now = 'paying') AS closing
FROM moves
GROUP BY day
