-- The catalogue with its year read as an integer, and whether that failed.
SELECT
    *,
    CASE WHEN regexp_full_match(year, ' *[+-]?[0-9]+ *') THEN try_cast(year AS INTEGER) END AS year_no,
    year IS NOT NULL AND year_no IS NULL AS bad_year
FROM staging_songs
