WITH {song_vectors}
SELECT song_id, [h, f] AS features FROM song_vectors
