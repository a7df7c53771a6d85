SELECT request_id,
    CASE WHEN regexp_full_match(start_text, '\d{4}-\d{1,2}-\d{1,2}') AND start_text NOT LIKE '0000%'
        THEN try_cast(start_text AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(end_text, '\d{4}-\d{1,2}-\d{1,2}') AND end_text NOT LIKE '0000%'
        THEN try_cast(end_text AS DATE) END AS end_date,
    CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'invalid_date'
        WHEN start_date > end_date THEN 'start_after_end'
        WHEN start_date < '2020-01-01' OR end_date > '2020-04-08' THEN 'out_of_range'
        ELSE 'ok' END AS status
FROM range_requests
