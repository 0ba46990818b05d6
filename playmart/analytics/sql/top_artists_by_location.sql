SELECT
    location,
    row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist_id)::INTEGER AS position,
    artist_id, plays,
    plays / sum(plays) OVER (PARTITION BY location) AS share,
    share / (sum(plays) OVER (PARTITION BY artist_id) / sum(plays) OVER ()) AS lift
FROM (SELECT location, artist_id, count(*) AS plays FROM {{play_fact}} GROUP BY ALL)
QUALIFY position <= 5
