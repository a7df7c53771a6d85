SELECT file_id, line_no, line_text,
    CASE WHEN field_count < 4 THEN 'too_few_fields'
        WHEN field_count > 4 THEN 'too_many_fields'
        WHEN report_date IS NULL THEN 'bad_date'
        WHEN new_cases IS NULL THEN 'bad_cases'
        WHEN new_deaths IS NULL THEN 'bad_deaths' END AS reason
FROM parsed_lines
WHERE is_data AND reason IS NOT NULL
