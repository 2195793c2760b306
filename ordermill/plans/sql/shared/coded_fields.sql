-- uses: mapped_fields
-- Mapped fields with valid codes.
SELECT m.* EXCLUDE (value), m.value AS old_value, coalesce(NOT list_contains(codes, m.value), false) AS is_replaced,
       CASE WHEN NOT is_replaced THEN m.value
            WHEN kind = 'zero' THEN right(repeat('0', width) || replace(codes[1], ' ', '0'), width)
            ELSE rpad(codes[1], width, ' ') END AS value
FROM mapped_fields m
LEFT JOIN (SELECT * FROM code_tables WHERE NOT (tag = '15' AND field = 'iban')) USING (tag, field)
