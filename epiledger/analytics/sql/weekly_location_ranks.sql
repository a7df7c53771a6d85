WITH ranked AS (
    SELECT date_trunc('week', report_date)::DATE AS week_start, location, sum(cases)::BIGINT AS cases,
        rank() OVER (PARTITION BY week_start ORDER BY sum(cases) DESC) AS case_rank
    FROM day_cases
    WHERE location NOT IN ('World', 'International')
    GROUP BY week_start, location
)
SELECT this.*, previous.case_rank AS previous_rank
FROM ranked AS this LEFT JOIN ranked AS previous
    ON previous.location = this.location AND previous.week_start = this.week_start - 7
