SELECT location, total_cases, population FROM location_cases JOIN places USING (location)
