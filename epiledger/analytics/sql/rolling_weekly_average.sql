SELECT this.location, this.report_date, count(*)::INTEGER AS days_reported,
    sum(span.cases) / 7 AS average_cases,
    average_cases / nullif(population, 0) * 1e6 AS average_per_million
FROM day_cases AS this
JOIN day_cases AS span
    ON span.location = this.location AND this.report_date - span.report_date BETWEEN 0 AND 6
LEFT JOIN places ON places.location = this.location
GROUP BY this.location, this.report_date, population
