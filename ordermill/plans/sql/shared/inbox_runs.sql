-- The waiting files with the run ids that continue the register.
SELECT file_id, string_split(file_path, '/')[-1] AS file_name,
       (SELECT coalesce(max(run_id), 0) FROM runs) + row_number() OVER (ORDER BY arrived_at, file_id) AS run_id
FROM inbox_files
