SELECT location, total_cases, population,
    total_cases / nullif(population, 0) * 1e6 AS cases_per_million
FROM location_cases JOIN places USING (location)
