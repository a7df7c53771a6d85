WITH words AS (
    SELECT * EXCLUDE (text), regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT doc_id, item_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM words
), items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size
    FROM shingles
    WHERE item_id IS NOT NULL
), leaks AS (
    SELECT doc_id, items.item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id, items.item_id, size
    HAVING containment >= 0.8
)
SELECT doc_id, count(item_id) > 0 AS contaminated, coalesce(max(containment), 0) AS containment,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
