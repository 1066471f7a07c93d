WITH {play_lines}
SELECT user_id, greatest(max(plays), 0) AS max_plays, count(*) AS n_lines
FROM good_lines WHERE split = 'train' GROUP BY user_id
