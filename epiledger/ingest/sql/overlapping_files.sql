WITH content AS (
    SELECT DISTINCT file_id, line_text
    FROM daily_lines
    WHERE line_text <> '' AND split_part(line_text, ',', 1) <> 'date'
), sizes AS (
    SELECT file_id, count(line_text) AS content_lines
    FROM (SELECT DISTINCT file_id FROM daily_lines) LEFT JOIN content USING (file_id)
    GROUP BY file_id
), pairs AS (
    SELECT a.file_id, b.file_id AS covering_file_id, count(*) AS shared_lines
    FROM content a JOIN content b ON a.line_text = b.line_text AND a.file_id <> b.file_id
    GROUP BY ALL
)
SELECT sizes.file_id, content_lines, covering_file_id, shared_lines
FROM sizes LEFT JOIN pairs
    ON pairs.file_id = sizes.file_id AND 10 * shared_lines >= 9 * content_lines
QUALIFY row_number() OVER (
    PARTITION BY sizes.file_id ORDER BY shared_lines DESC, covering_file_id
) = 1
