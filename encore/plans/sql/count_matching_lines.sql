WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM play_log)
SELECT count(*) AS n_lines, count(*) FILTER (WHERE contains(line, 'a')) AS n_with_a,
       count(*) FILTER (WHERE contains(line, 'b')) AS n_with_b
FROM lines
