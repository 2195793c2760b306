-- uses: stored_records
SELECT run_id, ds_id, tag, field, lag(run_id) OVER history AS previous_run_id,
       lag(ds_id) OVER history AS previous_ds_id,
       lag(value) OVER history AS old_value, value AS new_value
FROM stored_values JOIN stored_records USING (run_id, ds_id)
WHERE tag <> 'FT' AND field <> 'satzart'
WINDOW history AS (PARTITION BY panr, prnr, tag, field ORDER BY run_id, ds_id)
QUALIFY old_value <> new_value
