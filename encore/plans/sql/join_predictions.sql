WITH {play_lines},
m AS (SELECT item_id, avg(rating) AS prediction FROM bucketed_train WHERE bucket >= 20 GROUP BY item_id)
SELECT b.user_id, b.item_id, b.rating, m.prediction
FROM bucketed_train b JOIN m USING (item_id)
WHERE b.bucket < 10 AND m.prediction IS NOT NULL
