-- uses: line_segments
-- As order_segments: each run of source_lines is a delivery.
SELECT run_id AS delivery, dense_rank() OVER (PARTITION BY run_id ORDER BY ds_id) AS seq, *
FROM (SELECT run_id, ds_id, tag, arg_max(raw, seg_no) AS raw FROM line_segments GROUP BY ALL)
