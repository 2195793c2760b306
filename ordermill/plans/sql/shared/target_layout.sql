-- Target fields with their offset, their tag's place in an order line, and whether masking draws their value.
SELECT *, (sum(width) OVER (PARTITION BY tag ORDER BY row_no) - width)::INT AS start_pos,
       strpos('FT 11 13 14 05 12 15 16 17 19 90 95 B3 B4 B5 M1 M3 M4 PZ 60 61 62 63 64 65 66 67 68 69 '
              || '70 71 72 73 74 75 76 77 78 79 91', tag) AS tag_place,
       (tag = '15' AND field = 'iban')
           OR (tag IN ('13', 'B3', 'M3') AND start_pos BETWEEN 6 AND 49)
           OR (tag IN ('14', 'B4', 'M4') AND start_pos BETWEEN 2 AND 43) AS is_drawn
FROM field_mapping
