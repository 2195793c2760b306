-- uses: inbox_lines as source_lines, line_counts
SELECT run_id, file_name, coalesce(line_count, 0) AS line_count, coalesce(segment_count, 0) AS segment_count
FROM inbox_runs LEFT JOIN line_counts USING (run_id)
