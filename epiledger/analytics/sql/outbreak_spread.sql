WITH reached AS (
    SELECT coalesce(continent, 'Unknown') AS continent, min(report_date) AS report_date,
        if(population > 0, population, 0) AS people
    FROM day_cases LEFT JOIN places USING (location)
    WHERE cases > 0 AND location NOT IN ('World', 'International')
    GROUP BY location, continent, population
)
SELECT continent, report_date, count(*) AS new_locations,
    sum(count(*)) OVER so_far::BIGINT AS locations_so_far,
    sum(sum(people)) OVER so_far AS population_so_far
FROM reached
GROUP BY continent, report_date
WINDOW so_far AS (PARTITION BY continent ORDER BY report_date)
