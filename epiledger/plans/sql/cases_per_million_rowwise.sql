SELECT location, sum(decimal_cases * 1e6 / nullif(population, 0)) AS cases_per_million
FROM parsed_lines JOIN file_populations USING (location)
WHERE decimal_cases IS NOT NULL AND NOT contains(line_text, 'date')
GROUP BY location
