WITH timed AS (
    SELECT
        try_cast(regexp_extract(parse_filename(file_path), '\d{4}-\d\d-\d\d') AS DATE) AS arrival_day,
        try_cast(body ->> 'ts' AS BIGINT) AS ts
    FROM {{raw_records}}
    WHERE source = 'events' AND regexp_full_match(body ->> 'ts', '[+-]?\d+') AND ts IS NOT NULL
)
SELECT arrival_day, (arrival_day - try(epoch_ms(ts)::DATE))::INTEGER AS days_late, count(*) AS events
FROM timed
GROUP BY ALL
