WITH calendar AS (
    SELECT location, max(report_date) AS last_day,
        min(report_date) + unnest(range(max(report_date) - min(report_date) + 1))::INTEGER
            AS report_date
    FROM day_cases
    GROUP BY location
), counts AS (
    SELECT location, report_date, last_day, population,
        sum(coalesce(cases, 0)) OVER (PARTITION BY location ORDER BY report_date ROWS 13 PRECEDING)
            AS recent
    FROM calendar JOIN places USING (location) LEFT JOIN day_cases USING (location, report_date)
    WHERE population > 0
), high_days AS (
    SELECT *,
        report_date - row_number() OVER (PARTITION BY location ORDER BY report_date)::INTEGER AS run
    FROM counts
    WHERE recent * 1e6 >= 500 * population
)
SELECT location, min(report_date) AS start_date, max(report_date) AS end_date,
    max(recent / population * 1e6) AS peak_per_million, end_date = max(last_day) AS ongoing
FROM high_days
GROUP BY location, run
