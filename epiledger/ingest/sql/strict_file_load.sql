WITH judged AS (
    SELECT *, is_data AND (
        field_count <> 4 OR report_date IS NULL OR new_cases IS NULL OR new_deaths IS NULL
    ) AS is_bad
    FROM parsed_lines
)
SELECT file_id, count(*) FILTER (is_data) AS data_lines, count(*) FILTER (is_bad) AS bad_lines,
    min(line_no) FILTER (is_bad) AS first_bad_line, bad_lines = 0 AS accepted,
    if(accepted, coalesce(sum(new_cases) FILTER (is_data), 0), 0)::BIGINT AS loaded_cases
FROM judged
GROUP BY file_id
