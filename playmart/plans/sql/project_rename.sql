SELECT
    artist, song, length, ts AS start_time, userid AS user_id, level, sessionid AS session_id,
    location, useragent AS user_agent
FROM {{play_events}}
