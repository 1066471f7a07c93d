WITH {play_lines}
SELECT user_id, item_id, plays, rating, bucket,
       CASE WHEN bucket < 10 THEN 'test' WHEN bucket < 20 THEN 'validation' ELSE 'train' END AS part
FROM bucketed_train
