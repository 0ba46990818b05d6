SELECT ts, try(make_timestamp(seconds * 1000000)) AS utc_time FROM {{epoch_seconds}}
