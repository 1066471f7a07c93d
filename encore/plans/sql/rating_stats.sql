WITH {play_lines}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM good_lines WHERE split = 'train'
