WITH charts AS (
    SELECT
        week_start,
        row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id)::INTEGER AS position,
        song_id, count(*) AS plays, count(DISTINCT user_id) AS users
    FROM (SELECT *, date_trunc('week', epoch_ms(start_time))::DATE AS week_start FROM {{play_fact}})
    GROUP BY week_start, song_id
    QUALIFY position <= 100
)
SELECT
    *,
    (SELECT position FROM charts WHERE song_id = c.song_id AND week_start = c.week_start - 7)
        AS previous_position,
    (SELECT count(*) FROM charts WHERE song_id = c.song_id AND week_start <= c.week_start)::INTEGER
        AS weeks_on_chart
FROM charts AS c
