SELECT location,
    (sum(new_deaths) FILTER (received_at < TIMESTAMP '2020-04-09'))::BIGINT AS earlier_deaths,
    sum(new_deaths)::BIGINT AS later_deaths,
    CASE WHEN earlier_deaths IS NULL THEN 'added'
        WHEN earlier_deaths = later_deaths THEN 'same'
        ELSE 'changed' END AS status
FROM daily_reports
WHERE report_date BETWEEN '2020-01-01' AND '2020-04-08' AND new_deaths IS NOT NULL
    AND NOT contains(location, chr(10)) AND NOT contains(location, chr(13))
GROUP BY location
