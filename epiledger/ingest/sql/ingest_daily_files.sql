SELECT report_date, location, new_cases, new_deaths, field_count FROM parsed_lines WHERE is_data
