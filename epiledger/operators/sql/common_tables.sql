WITH split_lines AS NOT MATERIALIZED (
    SELECT *, coalesce(string_split(nullif(rtrim(line_text, ','), ''), ','), []) AS fields
    FROM daily_lines
),
-- Every report line with its typed fields; unreadable ones are null.
parsed_lines AS NOT MATERIALIZED (
    SELECT *,
        len(fields)::INTEGER AS field_count,
        coalesce(fields[1] <> 'date', false) AS is_data,
        CASE WHEN regexp_full_match(fields[1], '\d{4}-\d{1,2}-\d{1,2}') AND fields[1] NOT LIKE '0000%'
            THEN try_cast(fields[1] AS DATE) END AS report_date,
        fields[2] AS location,
        CASE WHEN regexp_full_match(fields[3], '[+-]?\d+')
            THEN try_cast(fields[3] AS BIGINT) END AS new_cases,
        CASE WHEN regexp_full_match(fields[4], '[+-]?\d+')
            THEN try_cast(fields[4] AS BIGINT) END AS new_deaths,
        CASE WHEN regexp_full_match(fields[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(fields[3] AS DOUBLE))
            THEN try_cast(fields[3] AS DOUBLE) END AS decimal_cases,
        CASE WHEN regexp_full_match(fields[4], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(fields[4] AS DOUBLE))
            THEN try_cast(fields[4] AS DOUBLE) END AS decimal_deaths
    FROM split_lines
),
-- The lines that count in the case report.
case_lines AS NOT MATERIALIZED (
    SELECT * FROM parsed_lines
    WHERE field_count = 4 AND new_cases IS NOT NULL
        AND report_date BETWEEN '2020-01-01' AND '2020-04-08'
),
-- The population lines that a plain comma split can read, and each location's last one.
plain_entries AS NOT MATERIALIZED (
    SELECT line_no, fields[2] AS location, try_cast(fields[5] AS DOUBLE) AS population
    FROM (SELECT *, string_split(rtrim(line_text, ','), ',') AS fields FROM population_lines)
    WHERE NOT contains(line_text, 'countriesAndTerritories') AND len(fields) = 5
        AND regexp_full_match(fields[5], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(population)
),
file_populations AS NOT MATERIALIZED (
    SELECT location, arg_max(population, line_no) AS population FROM plain_entries GROUP BY location
),
-- The population lines that are well-formed CSV records of five fields.
quoted_records AS NOT MATERIALIZED (
    SELECT line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM population_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){5}')
),
quoted_entries AS NOT MATERIALIZED (
    SELECT line_no,
        fields[1] AS countries_and_territories, fields[2] AS location, fields[3] AS continent,
        CASE WHEN regexp_full_match(fields[4], '\d{4}')
            THEN fields[4]::INTEGER END AS population_year,
        CASE WHEN regexp_full_match(fields[5], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(fields[5] AS DOUBLE))
            THEN try_cast(fields[5] AS DOUBLE) END AS population
    FROM quoted_records
    WHERE fields[1] IS DISTINCT FROM 'countriesAndTerritories'
),
-- Each location's last register entry that has a population.
places AS NOT MATERIALIZED (
    SELECT location, population, coalesce(continent, 'Unknown') AS continent
    FROM populations
    WHERE location IS NOT NULL AND population IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY location)
),
-- Sums of the typed reports per location-day and per location.
day_figures AS NOT MATERIALIZED (
    SELECT location, report_date, count(*) AS report_rows,
        coalesce(sum(new_cases), 0)::BIGINT AS cases, coalesce(sum(new_deaths), 0)::BIGINT AS deaths
    FROM daily_reports
    WHERE location IS NOT NULL AND report_date IS NOT NULL
    GROUP BY location, report_date
),
day_cases AS NOT MATERIALIZED (
    SELECT location, report_date, sum(new_cases)::BIGINT AS cases,
        sum(sum(new_cases)) OVER (PARTITION BY location ORDER BY report_date)::BIGINT AS total_cases
    FROM daily_reports
    WHERE location IS NOT NULL AND report_date IS NOT NULL AND new_cases IS NOT NULL
    GROUP BY location, report_date
),
location_cases AS NOT MATERIALIZED (
    SELECT location, sum(new_cases)::BIGINT AS total_cases
    FROM daily_reports
    WHERE location IS NOT NULL AND new_cases IS NOT NULL
    GROUP BY location
)
