WITH v AS (
    SELECT coalesce(CASE WHEN isnan(artist_hotttnesss) THEN NULL ELSE artist_hotttnesss END, 0.0) AS hotness,
           coalesce(CASE WHEN isnan(artist_familiarity) THEN NULL ELSE artist_familiarity END, 0.0) AS familiarity,
           song_id, artist_id
    FROM song_meta
)
SELECT hotness, familiarity, count(*) AS n_tracks, count(DISTINCT song_id) AS n_songs,
       count(DISTINCT artist_id) AS n_artists
FROM v GROUP BY hotness, familiarity
