SELECT * EXCLUDE (body) FROM {{checked_records}} WHERE reason IS NOT NULL
