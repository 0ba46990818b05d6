WITH spans AS {{session_summary}},
compared AS (
    SELECT
        a.user_id, a.start_time, count(*) > 1 AS has_company,
        count(*) FILTER (b.start_time <= a.start_time) AS running
    FROM spans AS a
    JOIN spans AS b ON a.user_id = b.user_id AND a.start_time <= b.end_time AND b.start_time <= a.end_time
    GROUP BY a.user_id, a.session_id, a.start_time
)
SELECT
    user_id, count(*) AS sessions, count(*) FILTER (has_company) AS overlapping, max(running) AS peak,
    first(start_time ORDER BY running DESC, start_time) AS peak_time
FROM compared
GROUP BY user_id
HAVING bool_or(has_company)
