WITH sessions AS (
    SELECT
        sessionid AS session_id, count(*) AS events, max(iteminsession) AS last_item,
        list(DISTINCT iteminsession) AS items
    FROM staging_events
    WHERE sessionid IS NOT NULL AND iteminsession >= 0
    GROUP BY sessionid
)
SELECT
    session_id, events, last_item,
    last_item::BIGINT + 1 - len(items) AS missing_items,
    list_min([n FOR n IN range(len(items)) IF NOT list_contains(items, n)])::INTEGER AS first_missing,
    events - len(items) AS surplus_rows
FROM sessions
WHERE missing_items > 0 OR surplus_rows > 0
