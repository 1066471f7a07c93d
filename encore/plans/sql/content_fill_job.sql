WITH {play_lines}, {content_rows}
SELECT user_id, item_id, rating FROM filled WHERE rating IS NOT NULL AND cluster IS NOT NULL
