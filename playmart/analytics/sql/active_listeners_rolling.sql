WITH active AS (
    SELECT DISTINCT userid, epoch_ms(ts)::DATE AS seen, min(seen) OVER (PARTITION BY userid) AS first_seen
    FROM staging_events WHERE userid <> '' AND ts IS NOT NULL
),
days AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM active)
SELECT
    day,
    count(DISTINCT userid) FILTER (first_seen = day) AS new_listeners,
    count(DISTINCT userid) FILTER (seen = day) AS active_1d,
    count(DISTINCT userid) FILTER (seen > day - 7) AS active_7d,
    count(DISTINCT userid) AS active_28d
FROM days LEFT JOIN active ON seen BETWEEN day - 27 AND day
GROUP BY day
