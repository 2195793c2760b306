-- uses: all_stored_orders as order_segments, order_tags, winning_values
SELECT tag, field, count(seq) AS record_count,
       count(*) FILTER (WHERE place = 1) AS from_first, count(*) FILTER (WHERE place = 2) AS from_second,
       count(*) FILTER (WHERE place = 3) AS from_third, count(seq) FILTER (WHERE place IS NULL) AS from_filler,
       count(*) FILTER (WHERE if(kind = 'zero', regexp_matches(left(source_value, -width), '[^0 ]'),
                                 regexp_matches(substr(source_value, width + 1), '[^ ]'))) AS lossy
FROM field_mapping
LEFT JOIN order_tags USING (tag)
LEFT JOIN winning_values USING (delivery, seq, row_no)
WHERE row_no IN (SELECT row_no FROM candidates WHERE tag IS NOT NULL)
GROUP BY ALL
