-- uses: keyed_cases, keyed_records, keyed_entries
SELECT workbook, sheet, row_no, case_key, coalesce(records, 0) AS stored_records, coalesce(export_count, 0) AS exports,
       last_export_id,
       CASE WHEN case_key IS NULL THEN 'no_key' WHEN export_count > 0 THEN 'delivered' WHEN records > 0 THEN 'stored'
            ELSE 'missing' END AS coverage
FROM keyed_cases
LEFT JOIN (SELECT case_key, count(*) AS records FROM keyed_records GROUP BY ALL) USING (case_key)
LEFT JOIN (
    SELECT case_key, count(DISTINCT export_id) AS export_count, max(export_id) AS last_export_id
    FROM keyed_entries GROUP BY ALL
) USING (case_key)
