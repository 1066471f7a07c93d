WITH {play_lines},
ids AS (SELECT 'user' AS kind, user_id AS id FROM good_lines UNION SELECT 'item', item_id FROM good_lines)
SELECT kind, id, ('0x' || substr(md5(id), 1, 7))::INTEGER AS key FROM ids
