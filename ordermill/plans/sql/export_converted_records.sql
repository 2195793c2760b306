-- uses: regular_orders as order_segments, padded_order_facts as order_facts
-- uses: converted_fields as final_fields, counted_fields
SELECT (row_number() OVER (ORDER BY tag_place, row_no))::INT AS column_no,
       lower('s' || tag || '__' || field) AS column_name, count(*) AS filled_rows,
       if(is_drawn, NULL, count(DISTINCT value)) AS distinct_values,
       if(is_drawn, NULL, min(value)) AS min_value, if(is_drawn, NULL, max(value)) AS max_value
FROM counted_fields
GROUP BY tag_place, row_no, tag, field, is_drawn
