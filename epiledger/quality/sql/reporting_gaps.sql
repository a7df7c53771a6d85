WITH calendar AS (
    SELECT location, min(report_date) AS first_day,
        DATE '2020-01-01' + unnest(range(99))::INTEGER AS report_date
    FROM day_figures
    GROUP BY location
), missing AS (
    SELECT location, report_date,
        report_date - row_number() OVER (PARTITION BY location ORDER BY report_date)::INTEGER AS run
    FROM calendar ANTI JOIN day_figures USING (location, report_date)
    WHERE report_date > first_day
)
SELECT location, min(report_date) AS gap_start, max(report_date) AS gap_end,
    count(*)::INTEGER AS missing_days, gap_end = '2020-04-08' AS open_ended
FROM missing
GROUP BY location, run
