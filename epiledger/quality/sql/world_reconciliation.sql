SELECT report_date,
    (sum(cases) FILTER (location = 'World'))::BIGINT AS world_cases,
    (sum(deaths) FILTER (location = 'World'))::BIGINT AS world_deaths,
    coalesce(sum(cases) FILTER (location <> 'World'), 0)::BIGINT AS summed_cases,
    coalesce(sum(deaths) FILTER (location <> 'World'), 0)::BIGINT AS summed_deaths,
    CASE WHEN world_cases IS NULL THEN 'no_world_row'
        WHEN world_cases = summed_cases AND world_deaths = summed_deaths THEN 'equal'
        ELSE 'different' END AS status
FROM day_figures
GROUP BY report_date
