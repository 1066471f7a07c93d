WITH {play_lines}, {content_rows},
per AS (
    SELECT user_id, cluster, count(*) AS n_lines, sum(plays) AS total_plays
    FROM (SELECT DISTINCT file_name, line_no, user_id, plays, cluster FROM train_c)
    WHERE cluster IS NOT NULL GROUP BY user_id, cluster
),
totals AS (SELECT user_id, sum(total_plays) AS t FROM per GROUP BY user_id)
SELECT p.user_id, p.cluster, p.n_lines, p.total_plays, p.total_plays / nullif(t.t, 0) AS share
FROM per p JOIN totals t USING (user_id)
