-- uses: landed_lines as source_lines, line_counts
WITH held AS (
    SELECT run_id, count(DISTINCT ds_id) AS line_count, count(*) AS segment_count FROM segments GROUP BY run_id
    UNION ALL
    SELECT run_id, line_count, segment_count FROM line_counts ANTI JOIN segments USING (run_id)
), loads AS (
    SELECT run_id, file_name,
           if(file_name IS NULL, 0, count(*) OVER (PARTITION BY file_name) - 1) AS replaced_runs,
           file_name IS NOT NULL AND row_number() OVER (PARTITION BY file_name ORDER BY loaded_at DESC, run_id DESC) > 1
               AS is_replaced
    FROM runs
)
SELECT run_id, file_name, coalesce(replaced_runs, 0) AS replaced_runs, coalesce(line_count, 0) AS line_count,
       coalesce(segment_count, 0) AS segment_count
FROM loads FULL JOIN held USING (run_id)
WHERE is_replaced IS NOT TRUE
