WITH {play_lines}, {content_rows}
SELECT user_id, cluster, avg(plays) AS mean_plays, count(*) AS n_rows
FROM train_c WHERE cluster IS NOT NULL GROUP BY user_id, cluster
