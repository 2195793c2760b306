-- uses: regular_records, record_texts
SELECT run_id, ds_id, panr, prnr, segment_count, amount
FROM stored_records JOIN regular_records USING (run_id, ds_id) JOIN record_texts USING (run_id, ds_id)
WHERE run_id IN (3, 4, 5, 6)
