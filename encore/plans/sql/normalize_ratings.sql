WITH {play_lines}
SELECT file_name, line_no, split, user_id, item_id, plays, rating FROM rated_lines
