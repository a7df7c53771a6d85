SELECT report_date, location, new_cases, new_deaths
FROM parsed_lines
WHERE is_data AND field_count = 4
