-- Every play with every catalogue row that it matches, before any pair is rejected.
SELECT
    play.ts AS start_time, play.userid AS user_id, play.level, listed.song_id, listed.artist_id,
    play.sessionid AS session_id, play.location, play.useragent AS user_agent
FROM {{play_events}} AS play
JOIN {{matchable_songs}} AS listed USING (artist, song, length)
