WITH {play_lines}
SELECT user_id, item_id, rating FROM train_ratings
