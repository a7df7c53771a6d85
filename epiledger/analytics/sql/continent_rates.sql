WITH countries AS (
    SELECT location, coalesce(sum(new_cases), 0) AS cases, coalesce(sum(new_deaths), 0) AS deaths
    FROM daily_reports
    WHERE location NOT IN ('World', 'International')
    GROUP BY location
)
SELECT continent, count(*) AS locations, sum(population) AS population,
    sum(cases)::BIGINT AS total_cases, sum(deaths)::BIGINT AS total_deaths,
    total_cases / sum(population) * 1e6 AS cases_per_million,
    total_deaths / sum(population) * 1e6 AS deaths_per_million
FROM countries JOIN places USING (location)
WHERE population > 0
GROUP BY continent
