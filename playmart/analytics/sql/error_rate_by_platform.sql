SELECT
    epoch_ms(ts)::DATE AS day,
    CASE WHEN contains(useragent, '(') THEN
        split_part(split_part(useragent[strpos(useragent, '(') + 1:], ';', 1), ')', 1)
    END AS platform,
    count(*) AS requests, count(*) FILTER (status >= 400) AS errors, errors / requests AS error_rate,
    count(DISTINCT userid) FILTER (status >= 400 AND userid <> '') AS listeners_hit
FROM staging_events
WHERE ts IS NOT NULL AND status IS NOT NULL
GROUP BY day, platform
