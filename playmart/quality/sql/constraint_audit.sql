WITH events AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (strlen(useragent) > 65535) AS useragent,
        count(if(strlen(COLUMNS([
            'artist', 'auth', 'firstname', 'gender', 'lastname', 'level', 'location', 'method',
            'page', 'song', 'userid'
        ])) > 1024, 1, NULL))
    FROM staging_events
),
songs AS (
    SELECT
        count(*) AS checked_rows,
        count(if(strlen(COLUMNS([
            'artist_id', 'artist_location', 'artist_name', 'song_id', 'title', 'year'
        ])) > 1024, 1, NULL))
    FROM staging_songs
),
pairs AS (
    SELECT count(*) AS checked_rows, count(*) - count(COLUMNS(['start_time', 'user_id', 'song_id', 'artist_id']))
    FROM {{matched_pairs}}
)
SELECT 'staging_events' AS table_name, name AS column_name, 'width' AS rule, checked_rows, value AS violations
FROM (UNPIVOT events ON COLUMNS(* EXCLUDE (checked_rows)))
UNION ALL
SELECT 'staging_songs', name, 'width', checked_rows, value
FROM (UNPIVOT songs ON COLUMNS(* EXCLUDE (checked_rows)))
UNION ALL
SELECT 'staging_songs', 'year', 'integer', count(*), count(*) FILTER (bad_year) FROM {{dated_catalogue}}
UNION ALL
SELECT 'songplay', name, 'required', checked_rows, value
FROM (UNPIVOT pairs ON COLUMNS(* EXCLUDE (checked_rows)))
