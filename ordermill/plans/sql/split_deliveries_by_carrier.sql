-- uses: carrier_orders as order_segments, carrier_delivery_facts as delivery_facts
-- uses: rekeyed_fields as final_fields, order_lines, envelopes
SELECT carrier_no, delivery_no, orders, total, header_line, trailer_line, line AS last_line
FROM envelopes JOIN order_lines USING (delivery)
WHERE seq = orders
