WITH points AS (
    SELECT location, date_trunc('month', report_date)::DATE AS month_start,
        report_date - month_start AS x, ln(cases) AS y
    FROM day_cases
    WHERE cases > 0
)
SELECT location, month_start, count(*)::INTEGER AS days_used,
    covar_pop(x, y) / var_pop(x) AS growth_rate, exp(avg(y) - growth_rate * avg(x)) AS start_cases
FROM points
GROUP BY location, month_start
HAVING count(*) >= 7
