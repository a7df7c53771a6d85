SELECT location, sum(decimal_cases) / nullif(population, 0) * 1e6 AS cases_per_million
FROM parsed_lines JOIN file_populations USING (location)
WHERE decimal_cases IS NOT NULL
GROUP BY location, population
