WITH {play_lines},
users AS (SELECT DISTINCT user_id FROM good_lines WHERE split = 'train'),
items AS (SELECT DISTINCT item_id FROM good_lines WHERE split = 'train'),
t AS (
    SELECT g.user_id, g.item_id, u.user_id IS NOT NULL AS ku, i.item_id IS NOT NULL AS ki
    FROM good_lines g LEFT JOIN users u ON g.user_id = u.user_id LEFT JOIN items i ON g.item_id = i.item_id
    WHERE g.split = 'test'
)
SELECT CASE WHEN ku AND ki THEN 'both_known' WHEN ku THEN 'user_only' WHEN ki THEN 'item_only' ELSE 'neither' END AS segment,
       count(*) AS n_rows, count(DISTINCT (user_id, item_id)) AS n_pairs
FROM t GROUP BY segment
