WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER series AS step, report_date - lag(report_date) OVER series AS gap
    FROM day_cases
    WINDOW series AS (PARTITION BY location ORDER BY report_date)
), smoothed AS (
    SELECT location, step, report_date, cases, cases::DOUBLE AS level, 0::DOUBLE AS trend
    FROM days
    WHERE step = 1
    UNION ALL
    SELECT days.location, days.step, days.report_date, days.cases,
        0.3 * days.cases + 0.7 * (level + gap * trend) AS new_level,
        0.1 * (new_level - level) / gap + 0.9 * trend
    FROM smoothed JOIN days ON days.location = smoothed.location AND days.step = smoothed.step + 1
)
SELECT location, report_date, cases, level, trend FROM smoothed
