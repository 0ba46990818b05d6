FROM {{load_event_logs}}
