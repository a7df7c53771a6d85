SELECT * FROM daily_reports WHERE location NOT IN ('World', 'International')
