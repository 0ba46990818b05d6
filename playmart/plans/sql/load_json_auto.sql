FROM {{load_song_files}}
