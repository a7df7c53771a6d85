SELECT location,
    sum(if(report_date < '2020-01-01', new_cases, 0))::BIGINT AS cases_before,
    sum(if(report_date BETWEEN '2020-01-01' AND '2020-04-08', new_cases, 0))::BIGINT AS cases_within,
    sum(if(report_date > '2020-04-08', new_cases, 0))::BIGINT AS cases_after,
    sum(if(report_date IS NULL, new_cases, 0))::BIGINT AS cases_undated,
    sum(new_cases)::BIGINT AS total_cases
FROM daily_reports
WHERE location IS NOT NULL AND new_cases IS NOT NULL
GROUP BY location
