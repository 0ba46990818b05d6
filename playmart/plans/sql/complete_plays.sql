SELECT * FROM {{play_events}} WHERE COLUMNS(['ts', 'userid', 'artist', 'song', 'length']) IS NOT NULL
