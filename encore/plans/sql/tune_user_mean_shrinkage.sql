WITH {play_lines},
s AS (SELECT user_id, sum(rating) AS s, count(rating) AS c FROM bucketed_train WHERE bucket >= 20 GROUP BY user_id),
v AS (SELECT b.rating, coalesce(s.s, 0) AS s, coalesce(s.c, 0) AS c
      FROM bucketed_train b LEFT JOIN s USING (user_id)
      WHERE b.bucket >= 10 AND b.bucket < 20 AND b.rating IS NOT NULL),
scores AS (
    SELECT g.grid_pos, g.rank, g.reg_param, g.max_iter, count(*) AS val_n,
           avg((v.rating - v.s / nullif(v.c + g.reg_param, 0)) ^ 2) AS val_mse
    FROM tuning_grid g, v GROUP BY g.grid_pos, g.rank, g.reg_param, g.max_iter
),
best AS (SELECT grid_pos FROM scores WHERE val_mse IS NOT NULL AND NOT isnan(val_mse)
         ORDER BY val_mse, grid_pos LIMIT 1)
SELECT s.grid_pos, s.rank, s.reg_param, s.max_iter, s.val_n, s.val_mse,
       s.grid_pos IN (SELECT grid_pos FROM best) AS is_best
FROM scores s ORDER BY s.grid_pos
