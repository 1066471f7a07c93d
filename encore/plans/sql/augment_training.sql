WITH {play_lines}, {content_rows}
SELECT user_id, item_id, plays AS rating, 'train' AS origin FROM good_lines WHERE split = 'train'
UNION ALL
SELECT user_id, item_id, rating, 'filled' AS origin FROM filled WHERE rating IS NOT NULL AND cluster IS NOT NULL
