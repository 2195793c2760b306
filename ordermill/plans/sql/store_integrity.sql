WITH lines AS (
    SELECT run_id, ds_id, NOT bool_or(tag = 'FT') AS orphan,
           list(seg_no ORDER BY seg_no) <> range(1, count(*) + 1) AS broken
    FROM segments GROUP BY ALL
)
SELECT run_id, run_id IN (SELECT run_id FROM runs) AS registered,
       run_id IN (SELECT run_id FROM record_lines) AS pending,
       count(ds_id) AS line_count, count(*) FILTER (WHERE orphan) AS orphan_lines,
       count(*) FILTER (WHERE broken) AS broken_lines,
       coalesce(max(ds_id) - min(ds_id) + 1 - count(ds_id), 0) AS lost_lines
FROM (SELECT run_id FROM runs UNION SELECT run_id FROM segments UNION SELECT run_id FROM record_lines)
LEFT JOIN lines USING (run_id)
GROUP BY run_id
