WITH {play_lines}, {content_rows}
SELECT file_name, line_no, user_id, item_id, plays, cluster FROM train_c
