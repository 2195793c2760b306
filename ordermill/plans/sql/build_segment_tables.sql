SELECT 'sa_' || lower(tag) AS table_name, run_id, ds_id, seg_no, segment_name,
       string_agg(field || '=' || substr(raw, start_pos + 1, width), '|' ORDER BY field_no) AS field_values
FROM segments JOIN source_layout USING (tag)
GROUP BY ALL
