WITH reported AS (
    SELECT location, count(*) AS reports, sum(new_cases) AS cases FROM daily_reports GROUP BY location
), names AS (
    SELECT location FROM daily_reports UNION SELECT location FROM populations
)
SELECT location,
    CASE WHEN reports IS NULL THEN 'no_reports'
        WHEN NOT EXISTS (FROM populations WHERE populations.location = names.location)
            THEN 'not_listed'
        WHEN population IS NULL THEN 'no_population'
        WHEN population <= 0 THEN 'not_positive'
        ELSE 'ok' END AS status,
    coalesce(reports, 0) AS report_rows, coalesce(cases, 0)::BIGINT AS total_cases
FROM names LEFT JOIN reported USING (location) LEFT JOIN places USING (location)
WHERE location IS NOT NULL
