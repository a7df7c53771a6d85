SELECT file_id, line_no, fields[3] AS cases_text, new_cases AS whole_cases, decimal_cases
FROM parsed_lines
