-- uses: combinations, keyed_cases, keyed_records
-- As order_segments: the latest record of each case's pension, multiplied by its repeated segments.
SELECT 0 AS delivery, dense_rank() OVER (ORDER BY run_id, ds_id, chosen) AS seq, run_id, ds_id, tag, raw
FROM combinations SEMI JOIN (
    SELECT run_id, ds_id FROM keyed_records SEMI JOIN keyed_cases USING (case_key)
    QUALIFY row_number() OVER (PARTITION BY case_key ORDER BY run_id DESC, ds_id DESC) = 1
) USING (run_id, ds_id)
