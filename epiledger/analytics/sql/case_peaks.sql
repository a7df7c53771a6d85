WITH counts AS (
    SELECT this.location, this.report_date, sum(span.cases)::BIGINT AS cases
    FROM day_cases AS this JOIN day_cases AS span
        ON span.location = this.location AND this.report_date - span.report_date BETWEEN 0 AND 6
    GROUP BY this.location, this.report_date
)
SELECT location, first(report_date ORDER BY cases DESC, report_date) AS peak_date,
    max(cases) AS peak_cases, max(report_date) AS latest_date,
    last(cases ORDER BY report_date) AS latest_cases,
    CASE WHEN peak_cases > 0 THEN latest_cases / peak_cases END AS share_of_peak
FROM counts
GROUP BY location
