-- uses: last_segments
-- The non-null field values of each stored record.
SELECT run_id, ds_id, tag, field, field_type, width, substr(raw, start_pos + 1, width) AS value
FROM last_segments JOIN source_layout USING (tag)
