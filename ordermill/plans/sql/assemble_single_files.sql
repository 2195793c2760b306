-- uses: exported_lines as text_lines, hex_lines
SELECT kind, source_id, line_count, octet_length(content) AS byte_count, sha256(content) AS sha256
FROM (
    SELECT kind, source_id, count(*) AS line_count, unhex(string_agg(line_hex || '0D0A', '' ORDER BY line_no)) AS content
    FROM hex_lines GROUP BY ALL
)
