-- uses: counted_fields
SELECT delivery, seq, run_id, ds_id, string_agg(value, '' ORDER BY tag_place, row_no) || 'Ÿ' AS line,
       string_agg(if(is_drawn, repeat('*', width), value), '' ORDER BY tag_place, row_no) || 'Ÿ' AS masked_line,
       string_agg(if(field = 'iban', repeat('*', width), value), '' ORDER BY tag_place, row_no) || 'Ÿ' AS iban_less_line
FROM counted_fields
GROUP BY ALL
