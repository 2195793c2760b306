-- uses: stored_records
WITH slices AS (
    SELECT run_id, ds_id, seg_no, tag || '.' || field AS address, substr(raw, start_pos + 1, width) AS value
    FROM segments JOIN source_layout USING (tag)
)
SELECT (row_number() OVER (ORDER BY run_id, ds_id, names.seg_no, payments.seg_no))::INT AS row_no,
       run_id, ds_id, prnr, names.value AS zuname, payments.value AS zlbt
FROM stored_records
LEFT JOIN (FROM slices WHERE address = '11.zuname') names USING (run_id, ds_id)
LEFT JOIN (FROM slices WHERE address = '61.zlbt') payments USING (run_id, ds_id)
WHERE voat = '21'
QUALIFY row_no <= 100
