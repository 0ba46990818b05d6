FROM {{plays_per_user}}
