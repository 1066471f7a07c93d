WITH {play_lines},
heard AS (SELECT * FROM good_lines WHERE plays > 0),
trained AS (SELECT DISTINCT user_id, item_id, TRUE AS played FROM heard WHERE split = 'train'),
listeners AS (SELECT DISTINCT user_id, TRUE AS known FROM trained)
SELECT h.user_id, coalesce(bool_or(l.known), FALSE) AS known, sum(h.plays) AS total_plays,
       coalesce(sum(h.plays) FILTER (t.played IS NULL), 0) AS new_plays,
       coalesce(sum(h.plays) FILTER (t.played IS NULL), 0) / sum(h.plays) AS novelty
FROM heard h
LEFT JOIN trained t ON h.user_id = t.user_id AND h.item_id = t.item_id
LEFT JOIN listeners l ON h.user_id = l.user_id
WHERE h.split = 'test'
GROUP BY h.user_id
