-- uses: landed_lines as source_lines, line_segments
SELECT run_id, ds_id, seg_no, field, tag,
       array_to_string(list_transform(regexp_extract_all(value, '(?s).'), lambda c: CASE
           WHEN c = '\' THEN '\\'
           WHEN c = chr(9) THEN '\t'
           WHEN c = chr(10) THEN '\n'
           WHEN c = chr(13) THEN '\r'
           WHEN unicode(c) BETWEEN 32 AND 126 THEN c
           WHEN unicode(c) < 256 THEN printf('\x%02x', unicode(c))
           WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
           ELSE printf('\U%08x', unicode(c)) END), '') AS escaped
FROM (SELECT *, substr(raw, start_pos + 1, width) AS value FROM line_segments JOIN source_layout USING (tag))
WHERE escaped <> value
