WITH {play_lines},
users AS (SELECT DISTINCT user_id FROM good_lines WHERE split = 'train')
SELECT t.file_name, t.line_no, t.user_id, t.item_id, u.user_id IS NOT NULL AS known
FROM good_lines t LEFT JOIN users u ON t.user_id = u.user_id
WHERE t.split = 'test'
