SELECT location, count(*) AS report_rows,
    count(*) - count(DISTINCT (report_date, new_cases, new_deaths, received_at)) AS repeated_rows,
    count(DISTINCT report_date) AS reported_days,
    count(*) FILTER (report_date IS NULL) AS undated_rows,
    count(*) FILTER (new_cases IS NULL OR new_deaths IS NULL) AS incomplete_rows,
    count(*) FILTER (new_cases < 0 OR new_deaths < 0) AS negative_rows,
    count(*) FILTER (report_date > received_at::DATE) AS future_rows
FROM daily_reports
GROUP BY location
