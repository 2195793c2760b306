-- uses: marked_rows
WITH judged AS (
    SELECT *, coalesce(row_no > marker_row, false) AS is_later, is_later AND len(cells) <= 18 AS is_case,
           len(list_filter(cells, lambda cell: regexp_matches(cell, '[^\pL\pM\pN\pP\pS ]'))) AS unclean
    FROM marked_rows
)
SELECT workbook, sheet, marker_row, count(*) FILTER (WHERE NOT is_later) AS skipped,
       count(*) FILTER (WHERE is_later AND NOT is_case) AS rejected, count(*) FILTER (WHERE is_case) AS imported,
       count(*) FILTER (WHERE is_case AND list_count(cells) = 0) AS empty_rows,
       count(*) FILTER (WHERE is_case AND cells[1] = 'Nr.') AS extra_markers,
       sum(if(is_case, unclean, 0))::BIGINT AS cleaned_cells
FROM judged
GROUP BY ALL
