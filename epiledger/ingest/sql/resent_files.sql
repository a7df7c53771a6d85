WITH files AS (
    SELECT file_id, count(*) AS line_count, string_agg(line_text, chr(10) ORDER BY line_text) AS text
    FROM daily_lines
    GROUP BY file_id
)
SELECT file_id, line_count, min(file_id) OVER (PARTITION BY text) AS original_file_id,
    file_id <> original_file_id AS is_copy
FROM files
