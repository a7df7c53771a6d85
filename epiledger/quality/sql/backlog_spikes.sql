SELECT this.location, this.report_date, this.cases, count(*)::INTEGER AS neighbour_days,
    median(other.cases::DOUBLE) AS typical_cases
FROM day_cases AS this JOIN day_cases AS other
    ON other.location = this.location AND abs(other.report_date - this.report_date) BETWEEN 1 AND 7
WHERE this.cases >= 20
GROUP BY this.location, this.report_date, this.cases
HAVING neighbour_days >= 5 AND this.cases > 4 * typical_cases
