-- uses: record_texts
WITH bounds AS (
    SELECT tag, max(min_count) AS min_count, max(max_count) AS max_count FROM source_layout GROUP BY tag
), counts AS (
    SELECT run_id, ds_id, tag, count(*) AS n FROM segments GROUP BY ALL
)
SELECT run_id, ds_id, tag, coalesce(n, 0)::INT AS occurrences,
       CASE WHEN occurrences < min_count THEN 'too_few' WHEN occurrences > max_count THEN 'too_many' END AS violation,
       if(violation = 'too_few', min_count, max_count) AS bound
FROM (SELECT run_id, ds_id, bounds.* FROM record_texts, bounds) LEFT JOIN counts USING (run_id, ds_id, tag)
WHERE violation IS NOT NULL
