-- uses: delivered_orders
SELECT export_id, line_no, tag, field, code, rpad(codes[1], width, ' ') AS default_code
FROM (SELECT export_id, line_no, unnest(map_keys(f)) AS address, unnest(map_values(f)) AS code FROM delivered_orders)
JOIN (SELECT * FROM code_tables JOIN field_mapping USING (tag, field)) ON address = tag || '.' || field
WHERE address <> '15.iban' AND length(code) = width AND NOT list_contains(codes, code)
