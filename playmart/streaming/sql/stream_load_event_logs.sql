SELECT
    file_path,
    line_no,
    body ->> 'artist' AS artist,
    body ->> 'auth' AS auth,
    body ->> 'firstName' AS firstname,
    body ->> 'gender' AS gender,
    try_cast(body ->> 'itemInSession' AS INTEGER) AS iteminsession,
    body ->> 'lastName' AS lastname,
    try_cast(body ->> 'length' AS FLOAT) AS length,
    body ->> 'level' AS level,
    body ->> 'location' AS location,
    body ->> 'method' AS method,
    body ->> 'page' AS page,
    try_cast(body ->> 'registration' AS DOUBLE) AS registration,
    try_cast(body ->> 'sessionId' AS BIGINT) AS sessionid,
    body ->> 'song' AS song,
    try_cast(body ->> 'status' AS INTEGER) AS status,
    try_cast(body ->> 'ts' AS BIGINT) AS ts,
    body ->> 'userAgent' AS useragent,
    body ->> 'userId' AS userid
FROM {{checked_records}}
WHERE source = 'events' AND reason IS NULL
