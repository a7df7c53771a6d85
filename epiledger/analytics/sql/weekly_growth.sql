WITH weeks AS (
    SELECT location, date_trunc('week', report_date)::DATE AS week_start,
        sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
    FROM day_figures
    GROUP BY location, week_start
)
SELECT this.*,
    CASE WHEN previous.cases > 0 THEN this.cases / previous.cases END AS case_growth,
    CASE WHEN previous.deaths > 0 THEN this.deaths / previous.deaths END AS death_growth
FROM weeks AS this LEFT JOIN weeks AS previous
    ON previous.location = this.location AND previous.week_start = this.week_start - 7
