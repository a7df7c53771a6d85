WITH files AS (
    SELECT location, report_date,
        sum(new_cases)::BIGINT AS file_cases, sum(new_deaths)::BIGINT AS file_deaths
    FROM parsed_lines
    WHERE field_count = 4
        AND report_date IS NOT NULL AND new_cases IS NOT NULL AND new_deaths IS NOT NULL
    GROUP BY ALL
)
SELECT location, report_date, file_cases, file_deaths, cases AS typed_cases, deaths AS typed_deaths,
    CASE WHEN cases IS NULL THEN 'files_only'
        WHEN file_cases IS NULL THEN 'typed_only'
        WHEN file_cases = cases AND file_deaths = deaths THEN 'equal'
        ELSE 'different' END AS status
FROM files FULL JOIN day_figures USING (location, report_date)
