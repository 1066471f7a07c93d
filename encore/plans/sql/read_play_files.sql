SELECT DISTINCT file_name, line_no, line FROM play_log WHERE starts_with(file_name, 'train/')
ORDER BY file_name, line_no
