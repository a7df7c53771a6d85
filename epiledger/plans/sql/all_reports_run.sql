WITH case_report AS (
    SELECT location, sum(new_cases)::BIGINT AS total_cases
    FROM daily_reports
    WHERE location NOT IN ('World', 'International') AND new_cases IS NOT NULL
        AND report_date BETWEEN '2020-01-01' AND '2020-04-08'
    GROUP BY location
), death_report AS (
    SELECT location, sum(new_deaths)::BIGINT AS total_deaths
    FROM daily_reports
    WHERE location IS NOT NULL AND new_deaths IS NOT NULL
        AND report_date BETWEEN '2020-03-29' AND '2020-03-30'
    GROUP BY location
), rate_report AS (
    SELECT location, total_cases / nullif(population, 0) * 1e6 AS cases_per_million
    FROM location_cases JOIN places USING (location)
)
SELECT location, total_cases, total_deaths, cases_per_million
FROM case_report FULL JOIN death_report USING (location) FULL JOIN rate_report USING (location)
