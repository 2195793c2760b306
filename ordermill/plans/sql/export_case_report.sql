-- uses: keyed_cases, keyed_entries
SELECT entry_id, workbook, sheet, row_no, export_id, panr_new || ' ' || prnr_new AS new_key, voat,
       coalesce(contains(upper(dekas), upper(voat)), false) AS voat_listed, nr, dekas, beschreibung, projekt
FROM keyed_entries JOIN keyed_cases USING (case_key)
