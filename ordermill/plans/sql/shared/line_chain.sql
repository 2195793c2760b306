-- The steps of reading each of source_lines, the one that meets an unknown tag included.
WITH RECURSIVE widths AS (
    SELECT tag, arg_max(start_pos + width, field_no) AS width FROM source_layout GROUP BY tag
), chain AS (
    SELECT run_id, ds_id, 1 AS seg_no, 'FT' AS tag, 0 AS start_offset, line AS remainder FROM source_lines
    UNION ALL
    SELECT run_id, ds_id, seg_no + 1,
           CASE WHEN left(behind, 2) IN ('SO', 'ST') THEN left(behind, 4)
                WHEN regexp_matches(behind, '^3[6-9][1 ]') THEN left(behind, 2) || 'B'
                WHEN regexp_matches(behind, '^3[6-9]2') THEN left(behind, 2) || 'E'
                ELSE left(behind, 2) END,
           start_offset + width, behind
    FROM (SELECT *, substr(remainder, width + 1) AS behind FROM chain JOIN widths USING (tag))
    WHERE behind <> '' AND NOT starts_with(behind, '  ')
)
SELECT chain.*, left(remainder, width) AS raw,
       CASE WHEN width IS NULL THEN 'unknown_tag' WHEN length(remainder) < width THEN 'truncated' END AS fault
FROM chain LEFT JOIN widths USING (tag)
