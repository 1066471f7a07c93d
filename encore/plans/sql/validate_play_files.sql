WITH {play_lines},
lines AS (
    SELECT DISTINCT file_name, line_no, line,
           regexp_full_match(line, '[ \t\n\x0B\f\r]*') AS blank,
           len(f) >= 3 AND coalesce(regexp_full_match(f[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false) AS good
    FROM play_fields
),
per_file AS (
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE good) AS n_good,
           count(*) FILTER (WHERE blank) AS n_blank,
           count(*) FILTER (WHERE NOT good AND NOT blank) AS n_bad
    FROM lines GROUP BY file_name
),
arrivals AS (
    SELECT file_name, min(arrived_at) AS first_arrival, count(DISTINCT arrived_at) AS deliveries
    FROM play_log GROUP BY file_name
)
SELECT file_name, n_lines, n_good, n_blank, n_bad, first_arrival, deliveries
FROM per_file JOIN arrivals USING (file_name)
