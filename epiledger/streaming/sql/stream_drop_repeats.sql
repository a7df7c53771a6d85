SELECT DISTINCT report_date, location, new_cases, new_deaths, received_at FROM daily_reports
