-- uses: target_layout
-- The segments of the delivered order lines, each with the text behind it.
WITH RECURSIVE widths AS (
    SELECT tag, sum(width)::INT AS width FROM field_mapping GROUP BY tag
), chain AS (
    SELECT export_id, line_no, 1 AS seg_no, 'FT' AS tag, line AS remainder
    FROM delivery_lines WHERE left(line, 4) NOT IN ('VOSZ', 'NCSZ')
    UNION ALL
    SELECT export_id, line_no, seg_no + 1, substr(remainder, width + 1, 2), substr(remainder, width + 1)
    FROM chain JOIN widths USING (tag)
)
SELECT export_id, line_no, seg_no, tag, left(remainder, width) AS raw, length(remainder) < width AS is_cut,
       substr(remainder, width + 1) AS behind
FROM chain JOIN widths USING (tag)
