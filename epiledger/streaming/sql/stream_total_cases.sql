SELECT location, count(*) AS counted_lines, sum(new_cases)::BIGINT AS total_cases
FROM case_lines
GROUP BY location
