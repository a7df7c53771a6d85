WITH totals AS (
    SELECT location, sum(cases)::BIGINT AS total_cases
    FROM day_cases
    WHERE report_date BETWEEN '2020-01-01' AND '2020-04-08'
        AND location NOT IN ('World', 'International')
    GROUP BY location
)
SELECT location, total_cases, row_number() OVER largest_first AS position,
    total_cases / nullif(sum(total_cases) OVER (), 0) AS case_share,
    sum(total_cases) OVER largest_first / nullif(sum(total_cases) OVER (), 0) AS running_share
FROM totals
WINDOW largest_first AS (ORDER BY total_cases DESC, location)
