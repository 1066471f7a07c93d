SELECT song_id, CASE WHEN isnan(artist_familiarity) THEN NULL ELSE artist_familiarity END AS artist_familiarity,
       CASE WHEN isnan(artist_hotttnesss) THEN NULL ELSE artist_hotttnesss END AS artist_hotttnesss
FROM song_meta
