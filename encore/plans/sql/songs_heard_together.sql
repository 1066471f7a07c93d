WITH {play_lines},
heard AS (SELECT DISTINCT user_id, item_id FROM good_lines WHERE split = 'train' AND plays > 0),
songs AS (SELECT item_id, count(*) AS n FROM heard GROUP BY item_id),
pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS shared
    FROM heard a JOIN heard b USING (user_id)
    WHERE a.item_id <> b.item_id
    GROUP BY ALL HAVING count(*) >= 2
),
ranked AS (
    SELECT item_a, item_b, shared, shared / sqrt(a.n * b.n) AS similarity,
           row_number() OVER (
               PARTITION BY item_a
               ORDER BY shared * shared // b.n DESC, (shared * shared % b.n) / b.n DESC, item_b
           ) AS rank
    FROM pairs JOIN songs a ON a.item_id = item_a JOIN songs b ON b.item_id = item_b
)
SELECT item_a, CAST(rank AS INTEGER) AS rank, item_b, shared, similarity FROM ranked WHERE rank <= 10
