WITH steps AS (
    SELECT page AS from_page, lead(page) OVER visit AS to_page, lead(ts) OVER visit - ts AS gap_ms
    FROM (SELECT DISTINCT sessionid, ts, iteminsession, page FROM staging_events)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW visit AS (PARTITION BY sessionid ORDER BY ts, iteminsession, page)
)
SELECT
    from_page, to_page, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
    sum(gap_ms)::DOUBLE / count(gap_ms) AS mean_gap_ms
FROM steps
GROUP BY from_page, to_page
