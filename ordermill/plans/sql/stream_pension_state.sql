-- uses: landed_lines as source_lines, line_records
SELECT panr, prnr, count(*) AS orders, make_timestamp(epoch_us(max(sent_at))) AS last_sent_at,
       arg_max(f['11.zuname'], place) AS zuname, arg_max(f['13.ort'], place) AS ort,
       arg_max(f['15.iban'], place) AS iban, arg_max(f['61.zlbt'], place) AS zlbt
FROM (SELECT *, row_number() OVER (ORDER BY sent_at NULLS FIRST, run_id, ds_id) AS place FROM line_records)
ANTI JOIN (FROM line_chain WHERE seg_no = 1 AND fault IS NOT NULL) USING (run_id, ds_id)
GROUP BY ALL
