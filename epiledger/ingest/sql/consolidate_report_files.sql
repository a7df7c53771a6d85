WITH files AS (
    SELECT file_id, string_agg(line_text, chr(10) ORDER BY line_text) AS text
    FROM daily_lines
    GROUP BY file_id
)
SELECT report_date, coalesce(location, 'World') AS location,
    try_cast(sum(new_cases) AS BIGINT) AS new_cases,
    try_cast(sum(new_deaths) AS BIGINT) AS new_deaths, count(*) AS source_lines
FROM parsed_lines
WHERE file_id IN (SELECT min(file_id) FROM files GROUP BY text)
    AND field_count = 4 AND location <> 'World'
    AND report_date IS NOT NULL AND new_cases IS NOT NULL AND new_deaths IS NOT NULL
GROUP BY GROUPING SETS ((report_date, location), (report_date))
