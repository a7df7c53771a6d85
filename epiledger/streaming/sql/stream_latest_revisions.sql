SELECT location, report_date, revision_id, new_cases, new_deaths
FROM report_revisions
WHERE location IS NOT NULL AND report_date IS NOT NULL
QUALIFY NOT withdrawn AND row_number() OVER (
    PARTITION BY location, report_date ORDER BY revised_at DESC, revision_id DESC
) = 1
