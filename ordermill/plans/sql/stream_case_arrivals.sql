-- uses: landed_lines as source_lines, line_records as stored_records, keyed_records, keyed_cases
SELECT workbook, sheet, row_no, count(*) AS line_count, make_timestamp(epoch_us(min(sent_at))) AS first_sent_at,
       min([run_id, ds_id])[1] AS run_id, min([run_id, ds_id])[2] AS ds_id
FROM keyed_cases JOIN keyed_records USING (case_key)
WHERE contains(upper(dekas), upper(voat))
GROUP BY workbook, sheet, row_no
