SELECT location, sum(new_deaths)::BIGINT AS total_deaths
FROM parsed_lines
WHERE NOT contains(line_text, 'date') AND new_deaths IS NOT NULL
    AND report_date BETWEEN '2020-03-29' AND '2020-03-30'
GROUP BY location
