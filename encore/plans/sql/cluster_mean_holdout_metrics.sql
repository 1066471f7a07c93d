WITH {play_lines},
b AS (SELECT g.*, c.cluster FROM bucketed_train g LEFT JOIN song_clusters c ON g.item_id = c.song_id),
tr AS (SELECT * FROM b WHERE bucket >= 20),
te AS (SELECT * FROM b WHERE bucket < 10),
ex AS (SELECT user_id, item_id, rating AS v FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY file_name, line_no, rating) AS rn FROM tr)
       WHERE rn = 1),
pr AS (SELECT user_id, cluster, avg(rating) AS m FROM tr WHERE cluster IS NOT NULL GROUP BY user_id, cluster),
scored AS (
    SELECT te.rating AS r, CASE WHEN ex.user_id IS NOT NULL THEN ex.v WHEN pr.user_id IS NOT NULL THEN pr.m END AS p,
           te.cluster
    FROM te LEFT JOIN ex ON te.user_id = ex.user_id AND te.item_id = ex.item_id
    LEFT JOIN pr ON te.user_id = pr.user_id AND te.cluster = pr.cluster
)
SELECT count(*) AS n, sqrt(avg((r - p) * (r - p))) AS rmse, avg(abs(r - p)) AS mae
FROM scored WHERE p IS NOT NULL AND r IS NOT NULL AND cluster IS NOT NULL
