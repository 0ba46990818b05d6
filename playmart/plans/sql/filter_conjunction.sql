FROM {{complete_plays}}
