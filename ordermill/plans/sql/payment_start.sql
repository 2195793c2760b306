-- uses: stored_records, start_months
SELECT run_id, ds_id, lpad(replace(f['61.zlbe'], ' ', '0'), 6, '0') AS zlbe_old,
       if(zlbe_old = '000000' OR voat IN ('70', '71', '72'), zlbe_old, start_month) AS zlbe_new
FROM stored_records JOIN start_months
    ON period = if(f['61.zlzr'] IN ('3', '6', '9'), f['61.zlzr'], '1') AND in_advance = (f['61.zlte'] IN ('0', ' ', ''))
WHERE base_month = '202111'
