WITH base_days AS (
    SELECT a.location, a.report_date, a.cases, sum(b.cases) AS week_total
    FROM day_cases a JOIN day_cases b
        ON a.location = b.location AND abs(a.report_date - b.report_date) <= 3
    GROUP BY ALL
    HAVING count(*) = 7
), factors AS (
    SELECT location, isodow(report_date) AS weekday, 7 * sum(cases) / sum(week_total) AS factor
    FROM base_days
    GROUP BY ALL
    HAVING count(*) >= 4 AND sum(cases) > 0 AND sum(week_total) > 0
)
SELECT days.location, report_date, cases, coalesce(factor, 1) AS weekday_factor,
    cases / weekday_factor AS adjusted_cases
FROM day_cases days LEFT JOIN factors
    ON factors.location = days.location AND weekday = isodow(report_date)
