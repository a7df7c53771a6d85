SELECT file_id, line_no, line_text FROM parsed_lines WHERE field_count = 4
