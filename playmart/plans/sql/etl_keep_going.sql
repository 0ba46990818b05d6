WITH faults AS MATERIALIZED (
    SELECT
        count(*) FILTER (source = 'events') AS in_logs, count(*) FILTER (source = 'songs') AS in_songs
    FROM {{load_error_report}}
),
new_events AS MATERIALIZED (
    FROM main.new_events UNION ALL FROM {{load_event_logs}} WHERE (SELECT in_logs FROM faults) = 0
),
new_songs AS MATERIALIZED (
    FROM main.new_songs UNION ALL FROM {{load_song_files}} WHERE (SELECT in_songs FROM faults) = 0
),
writes (step_no, action, target, bad_rows, row_count) AS MATERIALIZED (
    SELECT 1, 'load', 'staging_events', in_logs, (SELECT count(*) FROM new_events) FROM faults
    UNION ALL SELECT 2, 'load', 'staging_songs', in_songs, (SELECT count(*) FROM new_songs) FROM faults
    UNION ALL SELECT step_no + 2, 'insert', table_name, bad_rows, row_count FROM {{build_star_strict}}
),
stored_plays AS (
    WITH staging_events AS (FROM new_events), staging_songs AS (FROM new_songs)
    FROM {{play_fact}} WHERE (SELECT bad_rows FROM writes WHERE target = 'songplay') = 0
),
steps AS (
    FROM writes
    UNION ALL
    SELECT [8, 9, 14, 10, 11, 12, 13][step_no], 'sample', target, 0, least(row_count, 10) FROM writes
    UNION ALL
    SELECT 15, 'report', 'top_users', 0, least(count(DISTINCT user_id), 5)
    FROM stored_plays WHERE (SELECT bad_rows FROM writes WHERE target = 'users') = 0
    UNION ALL
    SELECT 16, 'report', 'top_locations', 0, least(count(*), 5)
    FROM (SELECT DISTINCT location FROM stored_plays)
)
SELECT step_no, action, target, if(bad_rows > 0, 'failed', 'done') AS status, bad_rows, row_count
FROM steps
