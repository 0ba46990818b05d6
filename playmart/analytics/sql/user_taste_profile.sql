WITH plays AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, artist_id) AS artist_plays FROM {{play_fact}}
)
SELECT
    user_id, count(*) AS plays, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
    count(DISTINCT epoch_ms(start_time)::DATE) AS active_days,
    count(*) FILTER (level = 'paid') / count(*) AS paid_share,
    first(artist_id ORDER BY artist_plays DESC, artist_id) AS top_artist_id,
    count(*) * count(*) / sum(artist_plays) AS effective_artists
FROM plays
GROUP BY user_id
