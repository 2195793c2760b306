-- As order_values, but with the test currency in every account.
SELECT delivery, seq, run_id, ds_id, tag, field,
       if(tag = '15' AND field = 'waehrung', 'XTS', substr(raw, start_pos + 1, width)) AS value
FROM order_segments JOIN source_layout USING (tag)
