WITH valid AS (
    SELECT request_id, location,
        try_cast(start_text AS DATE) AS start_date, try_cast(end_text AS DATE) AS end_date
    FROM range_requests
    WHERE regexp_full_match(start_text, '\d{4}-\d{1,2}-\d{1,2}')
        AND regexp_full_match(end_text, '\d{4}-\d{1,2}-\d{1,2}')
        AND '2020-01-01' <= start_date AND start_date <= end_date AND end_date <= '2020-04-08'
)
SELECT request_id, count(new_deaths) AS report_rows, sum(new_deaths)::BIGINT AS total_deaths
FROM valid LEFT JOIN daily_reports AS reports
    ON reports.location = valid.location AND report_date BETWEEN start_date AND end_date
GROUP BY request_id
