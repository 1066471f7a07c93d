WITH picked AS (
    SELECT * FROM song_meta QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY track_id) = 1
),
filled AS (
    SELECT song_id,
           CASE WHEN isnan(artist_familiarity) THEN 0 ELSE coalesce(artist_familiarity, 0) END AS a,
           CASE WHEN isnan(artist_hotttnesss) THEN 0 ELSE coalesce(artist_hotttnesss, 0) END AS b,
           CASE WHEN isnan(duration) THEN 0 ELSE coalesce(duration, 0) END AS c,
           CASE WHEN isnan(loudness) THEN 0 ELSE coalesce(loudness, 0) END AS d,
           CASE WHEN isnan(tempo) THEN 0 ELSE coalesce(tempo, 0) END AS e
    FROM picked
),
scaled AS (
    SELECT song_id, f.a / s.a AS a, f.b / s.b AS b, f.c / s.c AS c, f.d / s.d AS d, f.e / s.e AS e
    FROM filled f, (SELECT stddev_pop(a) AS a, stddev_pop(b) AS b, stddev_pop(c) AS c, stddev_pop(d) AS d, stddev_pop(e) AS e FROM filled) s
),
pairs AS (
    SELECT x.song_id AS item_a, y.song_id AS item_b,
           sqrt((x.a - y.a) ** 2 + (x.b - y.b) ** 2 + (x.c - y.c) ** 2 + (x.d - y.d) ** 2 + (x.e - y.e) ** 2) AS distance
    FROM scaled x JOIN scaled y ON x.song_id < y.song_id
)
SELECT * FROM pairs WHERE distance <= 0.25
