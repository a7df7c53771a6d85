SELECT file_id, line_no, is_data, contains(line_text, 'date') AS holds_header_word,
    location IN ('World', 'International') AS is_non_country
FROM parsed_lines
