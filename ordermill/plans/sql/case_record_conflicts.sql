-- uses: keyed_cases, keyed_records
WITH compared AS (
    SELECT workbook, sheet, row_no, unnest(['zlzr', 'zw']) AS attribute_name,
           trim(unnest([zlzr, zw]), ' ') AS case_value,
           trim(unnest([f['61.zlzr'], f['15.zahlweg']]), ' ') AS record_value, run_id, ds_id
    FROM keyed_cases JOIN keyed_records USING (case_key)
)
SELECT *
FROM compared
WHERE case_value <> '' AND record_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY workbook, sheet, row_no, attribute_name ORDER BY run_id DESC, ds_id DESC) = 1
    AND case_value <> record_value
