WITH {play_lines}, {content_rows},
rows AS (SELECT user_id, item_id, rating FROM filled WHERE rating IS NOT NULL AND cluster IS NOT NULL)
SELECT row_number() OVER (ORDER BY item_id, user_id, rating) AS position, user_id, item_id, rating
FROM rows ORDER BY position
