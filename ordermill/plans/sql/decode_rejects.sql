-- uses: landed_lines as source_lines, line_chain
SELECT run_id, ds_id, fault AS reason, tag, start_offset, seg_no - 1 AS whole_segments, remainder
FROM line_chain
WHERE fault IS NOT NULL
