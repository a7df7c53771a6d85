WITH read AS (SELECT * FROM parsed_lines WHERE NOT contains(line_text, 'date')),
bad AS (SELECT file_id, line_no FROM read WHERE decimal_cases IS NULL)
SELECT * FROM bad
UNION ALL BY NAME
SELECT location, sum(decimal_cases) / nullif(population, 0) * 1e6 AS cases_per_million
FROM read JOIN file_populations USING (location)
WHERE file_id NOT IN (SELECT file_id FROM bad)
GROUP BY location, population
