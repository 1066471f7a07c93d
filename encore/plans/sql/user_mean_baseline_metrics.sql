WITH {play_lines},
p AS (SELECT user_id, avg(rating) AS p FROM bucketed_train WHERE bucket >= 20 GROUP BY user_id),
t AS (SELECT b.rating AS r, p.p FROM bucketed_train b JOIN p USING (user_id)
      WHERE b.bucket < 10 AND b.rating IS NOT NULL AND p.p IS NOT NULL)
SELECT count(*) AS n, avg((r - p) * (r - p)) AS mse, sqrt(avg((r - p) * (r - p))) AS rmse,
       avg(abs(r - p)) AS mae, avg(abs(abs(r) - abs(p))) AS magnitude_mae
FROM t
