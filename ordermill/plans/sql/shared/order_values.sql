-- The source values of order_segments.
SELECT delivery, seq, run_id, ds_id, tag, field, substr(raw, start_pos + 1, width) AS value
FROM order_segments JOIN source_layout USING (tag)
