SELECT CAST(row_number() OVER (ORDER BY song_id, track_id) AS INTEGER) AS position,
       song_id, track_id, artist_hotttnesss, artist_familiarity
FROM song_meta ORDER BY song_id, track_id LIMIT 10
