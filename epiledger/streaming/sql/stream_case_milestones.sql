SELECT location, milestone::BIGINT AS milestone, min(report_date) AS reached_on,
    first(total_cases ORDER BY report_date) AS total_cases
FROM day_cases JOIN (VALUES (100), (1000), (10000), (100000)) AS milestones(milestone)
    ON total_cases >= milestone
GROUP BY location, milestone
