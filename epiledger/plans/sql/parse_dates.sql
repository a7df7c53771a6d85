SELECT file_id, line_no, fields[1] AS date_text, report_date FROM parsed_lines
