SELECT * FROM daily_reports WHERE report_date BETWEEN '2020-01-01' AND '2020-04-08'
