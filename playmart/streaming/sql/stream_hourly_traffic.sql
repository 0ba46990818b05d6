SELECT
    epoch_ms(date_trunc('hour', epoch_ms(ts))) AS hour_start, level, count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors
FROM (SELECT DISTINCT * FROM staging_events WHERE ts IS NOT NULL)
GROUP BY ALL
