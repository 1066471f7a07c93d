WITH {song_vectors},
d AS (SELECT item_a, item_b,
             1 - (ah * bh + af * bf) / (sqrt(ah * ah + af * af) * sqrt(bh * bh + bf * bf)) AS distance
      FROM song_pairs
      WHERE item_a <> item_b AND (ah <> 0 OR af <> 0) AND (bh <> 0 OR bf <> 0)),
r AS (SELECT *, row_number() OVER (PARTITION BY item_a ORDER BY round(distance, 6), item_b) AS rank FROM d)
SELECT item_a, CAST(rank AS INTEGER) AS rank, item_b, distance FROM r WHERE rank <= 10
