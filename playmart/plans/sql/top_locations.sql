SELECT row_number() OVER (ORDER BY count(*) DESC, location)::INTEGER AS position, location, count(*) AS cnt
FROM {{play_fact}}
GROUP BY location
QUALIFY position <= 5
