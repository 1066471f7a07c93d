SELECT track_id, song_id,
       coalesce(CASE WHEN isnan(artist_hotttnesss) THEN NULL ELSE artist_hotttnesss END, 0.0) AS artist_hotttnesss,
       coalesce(CASE WHEN isnan(artist_familiarity) THEN NULL ELSE artist_familiarity END, 0.0) AS artist_familiarity
FROM song_meta
