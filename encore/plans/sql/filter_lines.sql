SELECT DISTINCT file_name, line_no, line FROM play_log WHERE contains(line, 'a')
