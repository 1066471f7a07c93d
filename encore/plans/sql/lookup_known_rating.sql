WITH {play_lines},
t AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY file_name, line_no) AS rn,
             count(*) OVER (PARTITION BY user_id, item_id) AS n_lines
      FROM good_lines WHERE split = 'train')
SELECT user_id, item_id, plays AS first_plays, n_lines FROM t WHERE rn = 1
