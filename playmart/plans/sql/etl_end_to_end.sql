WITH staging_events AS MATERIALIZED {{load_event_logs}},
staging_songs AS MATERIALIZED {{load_song_files}}
FROM {{warehouse_summary}}
