WITH RECURSIVE links AS (
    SELECT DISTINCT one.location AS origin, other.location AS target
    FROM populations AS one JOIN populations AS other USING (countries_and_territories)
    WHERE one.location <> other.location
), reached AS (
    SELECT DISTINCT location, location AS member FROM populations WHERE location IS NOT NULL
    UNION
    SELECT location, target FROM reached JOIN links ON origin = member
)
SELECT reached.location, min(member) AS group_name, count(*) AS group_size,
    coalesce(sum(total_cases), 0)::BIGINT AS group_cases
FROM reached LEFT JOIN location_cases ON location_cases.location = member
GROUP BY reached.location
