SELECT location, sum(new_cases)::BIGINT AS total_cases
FROM case_lines
WHERE location NOT IN ('World', 'International')
GROUP BY location
