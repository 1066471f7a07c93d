WITH {play_lines}
SELECT user_id, item_id,
       ('0x' || substr(md5(user_id), 1, 7))::INTEGER AS user_key,
       ('0x' || substr(md5(item_id), 1, 7))::INTEGER AS item_key,
       plays, rating
FROM train_ratings
