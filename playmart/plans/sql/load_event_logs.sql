SELECT * EXCLUDE (file_path, line_no) FROM {{stream_load_event_logs}}
