WITH files AS (
    SELECT file_id, string_agg(line_text, chr(10) ORDER BY line_text) AS text
    FROM daily_lines
    GROUP BY file_id
), copies AS (
    SELECT file_id, file_id <> min(file_id) OVER (PARTITION BY text) AS is_copy FROM files
)
SELECT location, sum(if(is_copy, 0, new_cases))::BIGINT AS total_cases,
    sum(if(is_copy, new_cases, 0))::BIGINT AS resent_cases
FROM case_lines JOIN copies USING (file_id)
GROUP BY location
