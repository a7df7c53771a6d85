SELECT location, total_cases FROM location_cases WHERE location NOT IN ('World', 'International')
