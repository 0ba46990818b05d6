SELECT
    song_id, plays, row_number() OVER ranking AS position,
    (sum(plays) OVER ranking)::BIGINT AS running_plays,
    running_plays / sum(plays) OVER () AS running_share
FROM (SELECT song_id, count(*) AS plays FROM {{play_fact}} GROUP BY song_id)
WINDOW ranking AS (ORDER BY plays DESC, song_id)
