WITH {play_lines}
SELECT file_name, line_no, user_id, item_id, plays, rating FROM train_ratings
