-- uses: regular_orders as order_segments, converted_fields
SELECT * FROM crosswalk
UNION ALL
SELECT (SELECT coalesce(max(entry_id), 0) FROM crosswalk) + seq,
       (SELECT coalesce(max(export_id), 0) + 1
        FROM (SELECT export_id FROM crosswalk UNION SELECT export_id FROM delivery_lines)),
       seq, 'ausgang/lieferung_neu.txt',
       max(old_value) FILTER (WHERE field = 'prnr'), max(value) FILTER (WHERE field = 'prnr'),
       max(old_value) FILTER (WHERE field = 'panr'), max(value) FILTER (WHERE field = 'panr'),
       max(value) FILTER (WHERE field = 'voat')
FROM converted_fields
WHERE tag = 'FT'
GROUP BY seq
