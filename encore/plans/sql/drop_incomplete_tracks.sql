SELECT * FROM song_meta
WHERE track_id IS NOT NULL AND song_id IS NOT NULL AND title IS NOT NULL AND release IS NOT NULL
  AND artist_id IS NOT NULL AND artist_name IS NOT NULL
  AND artist_familiarity IS NOT NULL AND NOT isnan(artist_familiarity)
  AND artist_hotttnesss IS NOT NULL AND NOT isnan(artist_hotttnesss)
  AND duration IS NOT NULL AND NOT isnan(duration)
  AND loudness IS NOT NULL AND NOT isnan(loudness)
  AND tempo IS NOT NULL AND NOT isnan(tempo)
  AND year IS NOT NULL
