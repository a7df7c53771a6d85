SELECT location, sum(decimal_cases) AS total_cases
FROM parsed_lines
WHERE decimal_cases IS NOT NULL
GROUP BY location
