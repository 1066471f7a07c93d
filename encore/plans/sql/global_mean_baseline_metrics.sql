WITH {play_lines},
p AS (SELECT avg(rating) AS p FROM bucketed_train WHERE bucket >= 20),
t AS (SELECT rating AS r, p FROM bucketed_train, p WHERE bucket < 10 AND rating IS NOT NULL)
SELECT count(*) AS n, avg((r - p) * (r - p)) AS mse, sqrt(avg((r - p) * (r - p))) AS rmse,
       avg(abs(r - p)) AS mae, avg(abs(abs(r) - abs(p))) AS magnitude_mae
FROM t
