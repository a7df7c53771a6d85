WITH delays AS (
    SELECT location, count(*) AS n,
        list_sort(list((received_at::DATE - report_date)::INTEGER)) AS days
    FROM daily_reports
    WHERE location IS NOT NULL AND report_date <= received_at::DATE
    GROUP BY location
)
SELECT location, n AS report_rows, days[(n + 1) // 2] AS median_delay,
    days[(19 * n + 19) // 20] AS p95_delay, days[n] AS max_delay,
    len(list_filter(days, lambda delay: delay > 1)) AS late_rows
FROM delays
