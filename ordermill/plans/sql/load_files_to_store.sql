-- uses: inbox_lines as source_lines, line_segments
SELECT run_id, file_name, ds_id, seg_no, tag, raw FROM line_segments JOIN inbox_runs USING (run_id)
