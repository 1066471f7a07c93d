WITH {play_lines}
SELECT user_id, item_id, plays, rating FROM bucketed_train WHERE bucket < 10
