SELECT song_id, artist_hotttnesss, artist_familiarity FROM song_meta
