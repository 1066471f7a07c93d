WITH {play_lines}, {content_rows}
SELECT source, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM filled GROUP BY source
