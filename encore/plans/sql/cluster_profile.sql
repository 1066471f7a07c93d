WITH {play_lines},
members AS (SELECT DISTINCT song_id, cluster FROM song_clusters WHERE cluster IS NOT NULL),
sizes AS (SELECT cluster, count(*) AS n_songs FROM members GROUP BY cluster),
used AS (
    SELECT m.cluster, count(DISTINCT g.user_id) AS n_users, count(*) AS n_lines, sum(g.plays) AS total_plays
    FROM good_lines g JOIN members m ON g.item_id = m.song_id
    WHERE g.split = 'train' GROUP BY m.cluster
)
SELECT s.cluster, s.n_songs, coalesce(u.n_users, 0) AS n_users, coalesce(u.n_lines, 0) AS n_lines,
       coalesce(u.total_plays, 0.0) AS total_plays
FROM sizes s LEFT JOIN used u USING (cluster)
