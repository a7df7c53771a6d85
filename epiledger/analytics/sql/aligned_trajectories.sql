WITH starts AS (
    SELECT location, min(report_date) AS day_zero
    FROM day_cases
    WHERE total_cases >= 100
    GROUP BY location
)
SELECT location, report_date, (report_date - day_zero)::INTEGER AS days_since, total_cases,
    total_cases / nullif(population, 0) * 1e6 AS cases_per_million
FROM day_cases JOIN starts USING (location) LEFT JOIN places USING (location)
WHERE report_date >= day_zero
