WITH latest AS (
    SELECT location, arg_max(population, line_no) AS population
    FROM quoted_entries
    WHERE population IS NOT NULL
    GROUP BY location
)
SELECT location, sum(decimal_cases) / nullif(population, 0) * 1e6 AS cases_per_million
FROM parsed_lines JOIN latest USING (location)
WHERE decimal_cases IS NOT NULL
GROUP BY location, population
