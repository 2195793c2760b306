-- uses: inbox_lines as source_lines, line_counts
SELECT file_id, file_name, coalesce(line_count, 0) AS line_count, coalesce(segment_count, 0) AS segment_count,
       coalesce(char_count, 0) AS char_count, coalesce(rejected_lines, 0) AS rejected_lines
FROM inbox_runs LEFT JOIN line_counts USING (run_id)
