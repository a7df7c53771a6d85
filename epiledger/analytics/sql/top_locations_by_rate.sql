SELECT continent,
    row_number() OVER (
        PARTITION BY continent ORDER BY total_cases / population * 1e6 DESC, location
    )::INTEGER AS position,
    location, total_cases, total_cases / population * 1e6 AS cases_per_million
FROM location_cases JOIN places USING (location)
WHERE population > 0
QUALIFY position <= 10
