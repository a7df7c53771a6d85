WITH kept AS (
    SELECT *, date_trunc('month', received_at)::DATE AS arrival_month
    FROM daily_reports
    WHERE location IS NOT NULL AND report_date BETWEEN '2020-01-01' AND '2020-04-08'
)
SELECT batch_month, location, coalesce(sum(new_cases), 0)::BIGINT AS total_cases,
    coalesce(sum(new_deaths), 0)::BIGINT AS total_deaths
FROM (SELECT DISTINCT arrival_month AS batch_month FROM kept)
JOIN kept ON arrival_month <= batch_month
GROUP BY batch_month, location
