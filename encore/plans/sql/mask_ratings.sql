WITH {play_lines}, {content_rows}
SELECT file_name, line_no, user_id, item_id, cluster, CAST(NULL AS DOUBLE) AS rating FROM test_c
