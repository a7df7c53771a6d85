SELECT revision_id, location, report_date, row_number() OVER versions AS version,
    new_cases, new_deaths, withdrawn,
    revised_at AS valid_from, lead(revised_at) OVER versions AS valid_to
FROM (SELECT DISTINCT * FROM report_revisions)
WHERE location IS NOT NULL AND report_date IS NOT NULL
WINDOW versions AS (PARTITION BY location, report_date ORDER BY revised_at, revision_id)
