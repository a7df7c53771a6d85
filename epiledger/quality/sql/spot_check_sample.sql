WITH kept AS (
    SELECT * FROM day_figures
    WHERE report_date BETWEEN '2020-01-01' AND '2020-04-08'
        AND location NOT IN ('World', 'International')
)
SELECT location, report_date, report_rows, cases, deaths
FROM kept
WHERE location IN (
    SELECT location FROM kept GROUP BY location ORDER BY sha256('42:' || location) LIMIT 20
)
