-- uses: delivered_segments
WITH last_ones AS (
    SELECT * FROM delivered_segments
    QUALIFY seg_no = max(seg_no) OVER (PARTITION BY export_id, line_no, tag) AND NOT is_cut
), checked AS (
    SELECT export_id, line_no, tag, 'iban' AS leak_kind, substr(raw, start_pos + 1, width) AS text
    FROM last_ones JOIN target_layout USING (tag) WHERE tag = '15' AND field = 'iban'
    UNION ALL SELECT export_id, line_no, tag, 'town', raw[7:50] FROM last_ones WHERE tag IN ('13', 'B3', 'M3')
    UNION ALL SELECT export_id, line_no, tag, 'street', raw[3:35] FROM last_ones WHERE tag IN ('14', 'B4', 'M4')
), pooled AS (
    SELECT 'iban' AS leak_kind, rpad(unnest(codes || ['']), 34, ' ') AS text
    FROM code_tables WHERE tag = '15' AND field = 'iban'
    UNION ALL SELECT 'town', rpad(postcode, 10, ' ') || rpad(town, 34, ' ') FROM address_pool
    UNION ALL SELECT 'street', rpad(street, 33, ' ') FROM address_pool
)
SELECT export_id, line_no, tag, leak_kind, rtrim(text, ' ') AS leaked_text
FROM checked ANTI JOIN pooled USING (leak_kind, text)
