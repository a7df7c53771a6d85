SELECT location, row_no, continent, population, count(*) OVER entries AS candidates,
    count(DISTINCT population) OVER entries > 1 AS conflicting
FROM populations
WHERE location IS NOT NULL AND population IS NOT NULL
WINDOW entries AS (PARTITION BY location)
QUALIFY row_no = max(row_no) OVER entries
