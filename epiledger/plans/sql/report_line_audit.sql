WITH outcomes AS (
    SELECT
        CASE WHEN NOT is_data THEN 'header_or_blank'
            WHEN report_date IS NULL THEN 'bad_date'
            WHEN report_date NOT BETWEEN '2020-01-01' AND '2020-04-08' THEN 'out_of_range'
            WHEN field_count <> 4 THEN 'wrong_field_count'
            WHEN new_cases IS NULL THEN 'bad_count'
            ELSE 'counted' END AS total_cases,
        CASE WHEN NOT is_data THEN 'header_or_blank'
            WHEN report_date IS NULL THEN 'bad_date'
            WHEN report_date NOT BETWEEN '2020-03-29' AND '2020-03-30' THEN 'out_of_range'
            WHEN contains(line_text, 'date') THEN 'taken_for_header'
            WHEN new_deaths IS NULL THEN 'bad_count'
            ELSE 'counted' END AS total_deaths,
        CASE WHEN decimal_cases IS NULL THEN if(is_data, 'bad_count', 'header_or_blank')
            WHEN population IS NULL THEN 'no_population'
            ELSE 'counted' END AS cases_per_million
    FROM parsed_lines LEFT JOIN file_populations USING (location)
)
SELECT report, outcome, count(*) AS lines
FROM outcomes UNPIVOT (outcome FOR report IN (total_cases, total_deaths, cases_per_million))
GROUP BY report, outcome
