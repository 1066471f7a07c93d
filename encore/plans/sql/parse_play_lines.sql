WITH {play_lines}
SELECT file_name, line_no, arrived_at, f[1] AS user_id, f[2] AS item_id, CAST(f[3] AS DOUBLE) AS plays
FROM play_fields
WHERE len(f) >= 3
  AND regexp_full_match(f[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
