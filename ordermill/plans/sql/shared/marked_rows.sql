-- Sheet rows with their sheet's marker row.
SELECT *, min(row_no) FILTER (WHERE cells[1] = 'Nr.') OVER (PARTITION BY workbook, sheet) AS marker_row
FROM sheet_rows
