SELECT location, report_date, new_cases, new_deaths, received_at, population
FROM daily_reports JOIN places USING (location)
