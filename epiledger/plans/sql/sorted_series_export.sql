SELECT location, report_date, cases, deaths,
    row_number() OVER (ORDER BY location, report_date) AS position
FROM day_figures
