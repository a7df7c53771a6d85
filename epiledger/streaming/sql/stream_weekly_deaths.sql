WITH judged AS (
    SELECT location, new_deaths, date_trunc('week', report_date)::DATE AS week_start,
        received_at >= week_start + 14 AS late
    FROM daily_reports
    WHERE location IS NOT NULL AND report_date IS NOT NULL AND new_deaths IS NOT NULL
)
SELECT location, week_start, sum(if(late, 0, new_deaths))::BIGINT AS on_time_deaths,
    sum(if(late, new_deaths, 0))::BIGINT AS late_deaths, count(*) FILTER (late) AS late_rows
FROM judged
GROUP BY location, week_start
