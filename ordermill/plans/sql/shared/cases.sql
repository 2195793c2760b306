-- uses: marked_rows
-- The imported test cases.
SELECT workbook, sheet, row_no, c[1] AS nr, c[2] AS panr_prnr_dekas, c[3] AS besta, c[4] AS besta_kenn,
       c[5] AS zlzr, c[6] AS zw, c[7] AS dekas, c[8] AS dekas_kenn, c[9] AS dekas_zlzr, c[10] AS dekas_zw,
       c[11] AS dekas_kz, c[12] AS mf, c[13] AS h, c[14] AS mf_als_ml, c[15] AS beschreibung, c[16] AS projekt,
       c[17] AS sonstiges, c[18] AS erweiterte_infos
FROM (
    SELECT *, list_transform(cells, lambda cell: regexp_replace(cell, '[^\pL\pM\pN\pP\pS]', ' ', 'g')) AS c
    FROM marked_rows
    WHERE row_no > marker_row AND len(cells) <= 18
)
