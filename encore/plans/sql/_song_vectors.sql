-- One vector per song from its track with the smallest id, NULL and NaN as 0.
song_vectors AS (
    SELECT song_id,
           coalesce(CASE WHEN isnan(h) THEN NULL ELSE h END, 0.0) AS h,
           coalesce(CASE WHEN isnan(f) THEN NULL ELSE f END, 0.0) AS f
    FROM (SELECT song_id, artist_hotttnesss AS h, artist_familiarity AS f,
                 row_number() OVER (PARTITION BY song_id ORDER BY track_id) AS rn
          FROM song_meta)
    WHERE rn = 1
),
song_pairs AS (
    SELECT a.song_id AS item_a, b.song_id AS item_b, a.h AS ah, a.f AS af, b.h AS bh, b.f AS bf
    FROM song_vectors a CROSS JOIN song_vectors b
)
