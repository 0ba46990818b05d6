WITH current_catalogue AS (
    FROM staging_songs
    ANTI JOIN (FROM new_songs WHERE artist_id IS NOT NULL) USING (song_id, title, artist_name, duration)
    UNION ALL
    FROM new_songs
),
plays AS (
    FROM {{play_fact}}
    UNION ALL
    FROM {{backfilled_plays}}
    UNION ALL
    FROM (
        WITH staging_events AS {{unseen_events}}, staging_songs AS (FROM current_catalogue)
        FROM {{play_fact}}
    )
)
SELECT row_number() OVER (ORDER BY cnt DESC, user_id)::INTEGER AS position, first_name, last_name, cnt
FROM (SELECT user_id, count(*) AS cnt FROM plays GROUP BY user_id) JOIN {{upsert_users}} USING (user_id)
QUALIFY position <= 5
