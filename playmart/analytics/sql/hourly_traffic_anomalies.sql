WITH seen AS (
    SELECT epoch_ms(date_trunc('hour', epoch_ms(ts))) AS hour_start, sessionid
    FROM staging_events WHERE ts IS NOT NULL AND sessionid IS NOT NULL
),
hours AS (
    SELECT
        hour_start, strftime(epoch_ms(hour_start), '%w %H') AS peers, count(DISTINCT sessionid) AS sessions
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), 3600000)) AS hour_start FROM seen)
    LEFT JOIN seen USING (hour_start)
    GROUP BY hour_start
),
compared AS (SELECT *, median(sessions::DOUBLE) OVER (PARTITION BY peers) AS typical FROM hours)
SELECT
    hour_start, sessions, typical,
    median(abs(sessions - typical)) OVER (PARTITION BY peers) AS spread,
    abs(sessions - typical) > 5 * greatest(spread, 1) AS unusual
FROM compared
