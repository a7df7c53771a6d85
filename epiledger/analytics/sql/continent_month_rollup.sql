WITH days AS (
    SELECT date_trunc('month', report_date)::DATE AS month_start,
        coalesce(continent, 'Unknown') AS continent, location, cases, deaths
    FROM day_figures LEFT JOIN places USING (location)
    WHERE location <> 'World'
)
SELECT CASE grouping(month_start, continent, location)
        WHEN 0 THEN 'location' WHEN 1 THEN 'continent' WHEN 3 THEN 'month' ELSE 'all' END AS level,
    month_start, continent, location, sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths,
    count(DISTINCT location) AS locations
FROM days
GROUP BY ROLLUP (month_start, continent, location)
HAVING count(*) > 0
