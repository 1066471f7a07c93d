WITH {play_lines},
members AS (SELECT DISTINCT song_id, cluster FROM song_clusters WHERE cluster IS NOT NULL),
per_song AS (
    SELECT item_id, count(DISTINCT user_id) AS n_users, count(*) AS n_lines
    FROM good_lines WHERE split = 'train' GROUP BY item_id
),
ranked AS (
    SELECT m.cluster, p.item_id, p.n_users, p.n_lines,
           row_number() OVER (PARTITION BY m.cluster ORDER BY p.n_users DESC, p.n_lines DESC, p.item_id) AS rank
    FROM per_song p JOIN members m ON p.item_id = m.song_id
)
SELECT cluster, CAST(rank AS INTEGER) AS rank, item_id, n_users, n_lines FROM ranked WHERE rank <= 10
