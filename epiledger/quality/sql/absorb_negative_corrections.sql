WITH lowered AS (
    SELECT this.location, this.report_date, this.cases,
        greatest(min(later.total_cases), 0) AS adjusted_total
    FROM day_cases AS this JOIN day_cases AS later
        ON later.location = this.location AND later.report_date >= this.report_date
    GROUP BY this.location, this.report_date, this.cases
)
SELECT location, report_date, cases,
    adjusted_total - lag(adjusted_total, 1, 0) OVER (PARTITION BY location ORDER BY report_date)
        AS adjusted_cases,
    adjusted_total
FROM lowered
