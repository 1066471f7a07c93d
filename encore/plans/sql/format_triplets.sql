WITH {play_lines}
SELECT ('0x' || substr(md5(user_id), 1, 7))::INTEGER AS user_key,
       ('0x' || substr(md5(item_id), 1, 7))::INTEGER AS item_key, plays
FROM good_lines WHERE split = 'train'
