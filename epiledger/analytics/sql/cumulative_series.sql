WITH calendar AS (
    SELECT location,
        min(report_date) + unnest(range(max(report_date) - min(report_date) + 1))::INTEGER
            AS report_date
    FROM day_figures
    GROUP BY location
)
SELECT location, report_date, report_rows IS NOT NULL AS reported,
    coalesce(cases, 0) AS cases, coalesce(deaths, 0) AS deaths,
    sum(cases) OVER so_far::BIGINT AS total_cases, sum(deaths) OVER so_far::BIGINT AS total_deaths
FROM calendar LEFT JOIN day_figures USING (location, report_date)
WINDOW so_far AS (PARTITION BY location ORDER BY report_date)
