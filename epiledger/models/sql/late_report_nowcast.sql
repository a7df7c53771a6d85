WITH used AS (
    SELECT *, received_at::DATE - report_date AS delay
    FROM daily_reports
    WHERE received_at < TIMESTAMP '2020-04-09' AND location <> 'World' AND new_cases > 0
), recent AS (
    SELECT location, report_date, sum(new_cases)::BIGINT AS known_cases, (
        SELECT sum(if(delay <= DATE '2020-04-08' - known.report_date, new_cases, 0)) / sum(new_cases)
        FROM used
        WHERE used.report_date BETWEEN '2020-01-01' AND '2020-03-10'
    ) AS completeness
    FROM used AS known
    WHERE report_date BETWEEN '2020-03-11' AND '2020-04-08'
    GROUP BY location, report_date
)
SELECT *, known_cases / nullif(completeness, 0) AS nowcast_cases FROM recent
