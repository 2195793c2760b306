WITH largest AS (SELECT run_id FROM segments GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1)
SELECT table_name, group_id, count(*) AS row_count, coalesce(sum(length(text)), 0)::BIGINT AS char_count
FROM (
    SELECT 'segments' AS table_name, run_id AS group_id, raw AS text FROM segments ANTI JOIN largest USING (run_id)
    UNION ALL SELECT 'runs', run_id, file_name FROM runs ANTI JOIN largest USING (run_id)
    UNION ALL SELECT 'crosswalk', export_id, prnr_old FROM crosswalk
)
GROUP BY ALL
