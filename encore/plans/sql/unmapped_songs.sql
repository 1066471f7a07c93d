SELECT song_id, count(*) AS n_tracks, arg_min_null(artist_id, track_id) AS artist_id
FROM song_meta
WHERE song_id NOT IN (SELECT song_id FROM song_tracks)
GROUP BY song_id
