-- uses: order_tags, winning_values, target_layout
-- The padded target values of each order, with filler in the counters.
WITH unpadded AS (
    SELECT delivery, seq, run_id, ds_id, tag_place, row_no, tag, field, width, kind, is_drawn,
           CASE WHEN sources[1].tag IS NULL THEN sources[1].field END AS keyword,
           CASE WHEN field = 'satzartbezeichnungSZAT' THEN tag
                WHEN keyword = '#auftragsdatum' THEN '20240104'
                WHEN keyword = '#gesamtlaenge' THEN (1 + sum(width) OVER (PARTITION BY delivery, seq))::VARCHAR
                ELSE coalesce(source_value, '') END AS text
    FROM order_tags JOIN target_layout USING (tag) LEFT JOIN winning_values USING (delivery, seq, row_no)
)
SELECT * EXCLUDE (text),
       CASE WHEN kind = 'zero'
            THEN right(regexp_extract(text, '^[+-]?') || repeat('0', width - length(text))
                       || replace(regexp_replace(text, '^[+-]', ''), ' ', '0'), width)
            ELSE rpad(text, width, ' ') END AS value
FROM unpadded
