WITH {song_vectors},
d AS (SELECT item_a, item_b, sqrt((ah - bh) ^ 2 + (af - bf) ^ 2) AS distance FROM song_pairs WHERE item_a <> item_b),
r AS (SELECT *, row_number() OVER (PARTITION BY item_a ORDER BY round(distance, 6), item_b) AS rank FROM d)
SELECT item_a, CAST(rank AS INTEGER) AS rank, item_b, distance FROM r WHERE rank <= 10
