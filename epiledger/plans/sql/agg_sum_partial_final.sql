SELECT location, sum(new_deaths)::BIGINT AS total_deaths
FROM daily_reports
WHERE location IS NOT NULL AND new_deaths IS NOT NULL
GROUP BY location
