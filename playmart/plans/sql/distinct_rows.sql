FROM {{artist_versions}}
