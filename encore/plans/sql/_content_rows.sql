-- Train and test plays with their stored clusters (one row per matching
-- cluster row), each listener-song pair's first training count, and each
-- listener's mean training count per cluster.
train_c AS (
    SELECT g.*, c.cluster FROM good_lines g LEFT JOIN song_clusters c ON g.item_id = c.song_id
    WHERE g.split = 'train'
),
test_c AS (
    SELECT g.*, c.cluster FROM good_lines g LEFT JOIN song_clusters c ON g.item_id = c.song_id
    WHERE g.split = 'test'
),
exact AS (
    SELECT user_id, item_id, plays AS v FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY file_name, line_no, plays) AS rn
        FROM train_c) WHERE rn = 1
),
profile AS (
    SELECT user_id, cluster, avg(plays) AS m FROM train_c WHERE cluster IS NOT NULL GROUP BY user_id, cluster
),
filled AS (
    SELECT t.file_name, t.line_no, t.user_id, t.item_id, t.cluster,
           CAST(CASE WHEN e.user_id IS NOT NULL THEN e.v WHEN p.user_id IS NOT NULL THEN p.m END AS DOUBLE) AS rating,
           CASE WHEN e.user_id IS NOT NULL THEN 'exact' WHEN p.user_id IS NOT NULL THEN 'cluster_mean'
                ELSE 'unchanged' END AS source
    FROM test_c t
    LEFT JOIN exact e ON t.user_id = e.user_id AND t.item_id = e.item_id
    LEFT JOIN profile p ON t.user_id = p.user_id AND t.cluster = p.cluster
)
