-- uses: stored_records
-- The keys of the records of type 21 without a segment 71, 72 or 74.
SELECT run_id, ds_id
FROM stored_records
ANTI JOIN (SELECT run_id, ds_id FROM segments WHERE tag IN ('71', '72', '74')) USING (run_id, ds_id)
WHERE voat = '21'
