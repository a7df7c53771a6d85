WITH latest AS (
    SELECT * FROM report_revisions
    QUALIFY row_number() OVER (
        PARTITION BY location, report_date ORDER BY revised_at DESC, revision_id DESC
    ) = 1
)
SELECT location, count(revision_id) AS revised_days,
    coalesce(sum(cases), 0)::BIGINT AS reported_cases,
    coalesce(sum(deaths), 0)::BIGINT AS reported_deaths,
    coalesce(sum(if(revision_id IS NULL, cases, new_cases)) FILTER (withdrawn IS NOT TRUE), 0)
        ::BIGINT AS revised_cases,
    coalesce(sum(if(revision_id IS NULL, deaths, new_deaths)) FILTER (withdrawn IS NOT TRUE), 0)
        ::BIGINT AS revised_deaths
FROM day_figures FULL JOIN latest USING (location, report_date)
WHERE location IS NOT NULL AND report_date BETWEEN '2020-01-01' AND '2020-04-08'
GROUP BY location
