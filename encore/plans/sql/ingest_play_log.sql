WITH {play_lines},
first_arrival AS (SELECT file_name, min(arrived_at) AS arrived_at FROM play_log GROUP BY file_name)
SELECT g.file_name, g.line_no, g.split, g.user_id, g.item_id, g.plays, a.arrived_at
FROM good_lines g JOIN first_arrival a USING (file_name)
