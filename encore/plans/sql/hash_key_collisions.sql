WITH {play_lines},
ids AS (SELECT 'user' AS kind, user_id AS id FROM good_lines UNION SELECT 'item', item_id FROM good_lines)
SELECT kind, ('0x' || substr(md5(id), 1, 7))::INTEGER AS key, count(*) AS n_ids, list_sort(list(id)) AS ids
FROM ids GROUP BY ALL HAVING count(*) >= 2
