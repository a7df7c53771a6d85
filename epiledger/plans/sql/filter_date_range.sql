SELECT * FROM daily_reports WHERE report_date BETWEEN '2020-03-29' AND '2020-03-30'
