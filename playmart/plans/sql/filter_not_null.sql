FROM {{identified_songs}}
