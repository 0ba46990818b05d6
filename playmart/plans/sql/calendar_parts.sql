SELECT
    ts, hour(utc_time)::INTEGER AS hour, day(utc_time)::INTEGER AS day,
    weekofyear(utc_time)::INTEGER AS week, month(utc_time)::INTEGER AS month,
    year(utc_time)::INTEGER AS year, dayofweek(utc_time)::INTEGER AS weekday
FROM {{epoch_to_timestamp}}
