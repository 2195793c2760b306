-- uses: cases
SELECT workbook, sheet, row_no, project AS projekt,
       CASE WHEN project IS NULL THEN 'fill' WHEN row_no % 5 = 0 THEN 'test' ELSE 'train' END AS row_role
FROM (SELECT *, nullif(trim(projekt, ' '), '') AS project FROM cases)
WHERE trim(beschreibung, ' ') <> '' AND coalesce(nr, '') <> 'Nr.'
