-- uses: inbox_lines
SELECT file_id, file_name, ds_id, line FROM inbox_lines
