SELECT file_id, line_no, report_date, location, new_cases, new_deaths
FROM parsed_lines
WHERE report_date IS NOT NULL AND new_cases IS NOT NULL AND new_deaths IS NOT NULL
