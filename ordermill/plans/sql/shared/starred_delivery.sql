-- uses: padded_order_facts as order_facts, converted_fields as final_fields, order_lines, envelopes
-- The one masked delivery of order_segments, with stars over the drawn values.
SELECT seq AS line_no, masked_line AS line_starred FROM order_lines
UNION ALL SELECT 0, header_line FROM envelopes
UNION ALL SELECT orders + 1, trailer_line FROM envelopes
