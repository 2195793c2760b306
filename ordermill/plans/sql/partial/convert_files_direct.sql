-- uses: inbox_lines as source_lines, line_orders as order_segments
-- uses: padded_order_facts as order_facts, restarted_fields as final_fields, order_lines, envelopes
SELECT file_id, line_no, line_starred
FROM (
    SELECT delivery, seq AS line_no, iban_less_line AS line_starred FROM order_lines
    UNION ALL SELECT delivery, 0, header_line FROM envelopes
    UNION ALL SELECT delivery, orders + 1, trailer_line FROM envelopes
) JOIN inbox_runs ON run_id = delivery
