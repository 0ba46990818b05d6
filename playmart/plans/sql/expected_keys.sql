-- The JSON keys that the two loads read, in column order.
SELECT source, unnest(keys) AS json_key, generate_subscripts(keys, 1) AS position
FROM (VALUES
    ('events', [
        'artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length', 'level',
        'location', 'method', 'page', 'registration', 'sessionId', 'song', 'status', 'ts',
        'userAgent', 'userId'
    ]),
    ('songs', [
        'num_songs', 'artist_id', 'artist_latitude', 'artist_longitude', 'artist_location',
        'artist_name', 'song_id', 'title', 'duration', 'year'
    ])
) AS sources (source, keys)
