FROM {{play_events}}
