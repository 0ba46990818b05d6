SELECT DISTINCT * FROM {{artist_credits}}
