WITH spread AS (
    SELECT location, report_date + days AS report_date,
        if(days = 0, greatest(cases, 0), 0) AS cases, greatest(cases, 0) * weight / 16 AS pressure
    FROM day_cases,
        (VALUES (0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 3), (6, 2), (7, 1)) AS w(days, weight)
), weeks AS (
    SELECT DISTINCT location, report_date, sum(cases) OVER week::BIGINT AS week_cases,
        sum(pressure) OVER week AS week_pressure
    FROM spread
    WINDOW week AS (PARTITION BY location ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT *, week_cases / nullif(week_pressure, 0) AS reproduction_number
FROM weeks SEMI JOIN day_cases USING (location, report_date)
