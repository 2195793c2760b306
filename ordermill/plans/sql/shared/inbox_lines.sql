-- uses: inbox_runs, windows_1252
-- The lines of the waiting files.
WITH bytes AS (
    SELECT file_id, unnest(pairs) AS byte, generate_subscripts(pairs, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(hex(file_bytes), '..') AS pairs FROM inbox_files)
), texts AS (
    SELECT file_id, regexp_split_to_array(string_agg(symbol, '' ORDER BY place), '\r\n|\n|\r') AS pieces
    FROM bytes JOIN windows_1252 USING (byte)
    GROUP BY ALL
), pieces AS (
    SELECT file_id, unnest(pieces) AS line, generate_subscripts(pieces, 1)::BIGINT AS ds_id, len(pieces) AS piece_count
    FROM texts
)
SELECT file_id, file_name, run_id, ds_id, line
FROM pieces JOIN inbox_runs USING (file_id)
WHERE ds_id < piece_count OR line <> ''
