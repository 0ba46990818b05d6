SELECT
    file_path,
    line_no,
    body ->> 'artist' AS artist,
    body ->> 'auth' AS auth,
    body ->> 'firstName' AS firstname,
    body ->> 'gender' AS gender,
    body ->> 'itemInSession' AS iteminsession,
    body ->> 'lastName' AS lastname,
    try_cast(body ->> 'length' AS DOUBLE) AS length,
    body ->> 'level' AS level,
    body ->> 'location' AS location,
    body ->> 'method' AS method,
    body ->> 'page' AS page,
    try_cast(body ->> 'registration' AS DOUBLE) AS registration,
    body ->> 'sessionId' AS sessionid,
    body ->> 'song' AS song,
    body ->> 'status' AS status,
    body ->> 'ts' AS ts,
    body ->> 'userAgent' AS useragent,
    body ->> 'userId' AS userid
FROM {{raw_records}}
WHERE source = 'events' AND body IS NOT NULL
