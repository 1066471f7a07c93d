WITH lines AS (
    SELECT DISTINCT file_name, line_no,
           string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, chr(9)) AS p
    FROM play_log
)
SELECT file_name, line_no, p[1] AS user_id, p[2] AS item_id, CAST(trim(p[3]) AS DOUBLE) AS rating
FROM lines
WHERE len(p) = 3 AND p[1] <> '' AND p[2] <> ''
  AND regexp_full_match(trim(p[3]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
