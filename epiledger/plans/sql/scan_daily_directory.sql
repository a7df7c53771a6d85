SELECT report_date, location, decimal_cases AS new_cases, decimal_deaths AS new_deaths
FROM parsed_lines
WHERE is_data
