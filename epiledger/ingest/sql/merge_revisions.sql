WITH latest AS (
    SELECT * FROM report_revisions
    WHERE location IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location, report_date ORDER BY revised_at DESC, revision_id DESC
    ) = 1
)
SELECT location, report_date,
    if(revision_id IS NULL, cases, new_cases) AS cases,
    if(revision_id IS NULL, deaths, new_deaths) AS deaths,
    CASE WHEN revision_id IS NULL THEN 'reported'
        WHEN report_rows IS NULL THEN 'inserted'
        ELSE 'updated' END AS origin
FROM day_figures FULL JOIN latest USING (location, report_date)
WHERE withdrawn IS NOT TRUE
