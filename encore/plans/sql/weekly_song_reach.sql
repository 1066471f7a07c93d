WITH {play_lines}
SELECT item_id, CAST(date_trunc('week', CAST(split_part(file_name, '/', 2) AS DATE)) AS DATE) AS week_start,
       count(DISTINCT user_id) AS n_listeners
FROM good_lines WHERE plays > 0 GROUP BY ALL
