WITH p AS (
    SELECT track_id, song_id,
           coalesce(CASE WHEN isnan(artist_hotttnesss) THEN NULL ELSE artist_hotttnesss END, 0.0) AS h,
           coalesce(CASE WHEN isnan(artist_familiarity) THEN NULL ELSE artist_familiarity END, 0.0) AS f
    FROM song_meta
),
c AS (SELECT j, 0.25 * (j % 5) AS ch, 0.25 + 0.5 * (j // 5) AS cf FROM range(10) t(j)),
d AS (SELECT p.track_id, p.song_id, c.j, (p.h - c.ch) ^ 2 + (p.f - c.cf) ^ 2 AS d2 FROM p, c)
SELECT track_id, song_id, CAST(arg_min(j, (d2, j)) AS INTEGER) AS cluster, sqrt(min(d2)) AS distance
FROM d GROUP BY track_id, song_id
