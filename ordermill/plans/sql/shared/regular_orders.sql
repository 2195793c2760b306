-- uses: combinations, regular_records
-- As order_segments: the regular records in one delivery, multiplied by their repeated segments.
SELECT 0 AS delivery, dense_rank() OVER (ORDER BY run_id, ds_id, chosen) AS seq, run_id, ds_id, tag, raw
FROM combinations SEMI JOIN regular_records USING (run_id, ds_id)
