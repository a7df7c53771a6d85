SELECT location, sum(cases)::BIGINT AS total_cases, sum(deaths)::BIGINT AS total_deaths,
    CASE WHEN total_cases > 0 THEN total_deaths / total_cases END AS deaths_per_case,
    total_deaths / nullif(population, 0) * 1e6 AS deaths_per_million
FROM day_figures LEFT JOIN places USING (location)
WHERE report_date BETWEEN '2020-01-01' AND '2020-04-08'
GROUP BY location, population
