FROM {{artist_credits}}
