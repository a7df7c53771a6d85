SELECT file_id, line_no, field_count,
    fields[1] AS date_text, location, fields[3] AS cases_text, fields[4] AS deaths_text
FROM parsed_lines
