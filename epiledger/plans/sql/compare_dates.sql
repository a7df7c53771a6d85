SELECT report_date, count(*) AS report_rows,
    report_date BETWEEN '2020-01-01' AND '2020-04-08' AS in_study_window,
    report_date BETWEEN '2020-03-29' AND '2020-03-30' AS in_death_report
FROM daily_reports
GROUP BY report_date
