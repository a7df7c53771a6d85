SELECT location, new_cases FROM case_lines
