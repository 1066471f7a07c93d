-- Good play lines, each (file_name, line_no) once, and their ratings within
-- the split (10 x plays / the listener's maximum, NULL when that is <= 0).
play_fields AS (
    SELECT file_name, line_no, arrived_at, line,
           regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS f
    FROM play_log
),
good_lines AS (
    SELECT DISTINCT file_name, line_no, split_part(file_name, '/', 1) AS split,
           f[1] AS user_id, f[2] AS item_id, CAST(f[3] AS DOUBLE) AS plays
    FROM play_fields
    WHERE len(f) >= 3
      AND regexp_full_match(f[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
),
rated_lines AS (
    SELECT g.*, 10 * g.plays / nullif(greatest(m.max_plays, 0), 0) AS rating
    FROM good_lines g
    JOIN (SELECT split, user_id, max(plays) AS max_plays FROM good_lines GROUP BY split, user_id) m
      USING (split, user_id)
),
train_ratings AS (SELECT * FROM rated_lines WHERE split = 'train'),
test_ratings AS (SELECT * FROM rated_lines WHERE split = 'test'),
bucketed_train AS (
    SELECT *, ('0x' || substr(md5('12345|' || user_id || '|' || item_id), 1, 7))::INTEGER % 100 AS bucket
    FROM train_ratings
)
