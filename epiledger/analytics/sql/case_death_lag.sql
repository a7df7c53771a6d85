SELECT this.location, (later.report_date - this.report_date)::INTEGER AS lag_days, count(*) AS pairs,
    CASE WHEN count(*) >= 3
        AND min(this.cases) < max(this.cases) AND min(later.deaths) < max(later.deaths)
        THEN corr(this.cases, later.deaths) END AS correlation
FROM day_figures AS this JOIN day_figures AS later
    ON later.location = this.location AND later.report_date - this.report_date BETWEEN 0 AND 21
GROUP BY this.location, lag_days
