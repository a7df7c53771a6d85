SELECT location, total_cases FROM location_cases ORDER BY location
