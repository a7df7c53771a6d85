SELECT line_no, countries_and_territories, location, continent, population_year, population
FROM quoted_entries
