SELECT location, report_date, population,
    cases / nullif(population, 0) * 1e6 AS cases_per_million,
    deaths / nullif(population, 0) * 1e6 AS deaths_per_million
FROM day_figures JOIN places USING (location)
