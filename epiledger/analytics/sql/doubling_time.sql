SELECT this.location, this.report_date, this.total_cases, max(earlier.report_date) AS half_date,
    (this.report_date - half_date)::INTEGER AS doubling_days
FROM day_cases AS this LEFT JOIN day_cases AS earlier
    ON earlier.location = this.location AND earlier.report_date < this.report_date
        AND 2 * earlier.total_cases <= this.total_cases
WHERE this.total_cases > 0
GROUP BY this.location, this.report_date, this.total_cases
