SELECT place AS line_no, quoted_entries.* EXCLUDE (line_no)
FROM quoted_entries
JOIN (SELECT line_no, row_number() OVER (ORDER BY line_no) AS place FROM population_lines)
    USING (line_no)
