WITH {play_lines},
validation AS (SELECT user_id, item_id, rating FROM bucketed_train WHERE bucket < 10)
SELECT t.user_id, t.item_id, t.rating FROM train_ratings t
WHERE NOT EXISTS (
    SELECT 1 FROM validation v
    WHERE v.user_id IS NOT DISTINCT FROM t.user_id AND v.item_id IS NOT DISTINCT FROM t.item_id
      AND v.rating IS NOT DISTINCT FROM t.rating)
