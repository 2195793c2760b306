-- uses: landed_lines as source_lines, line_orders as order_segments, coded_fields as final_fields, order_lines
SELECT run_id, ds_id, seq, line FROM order_lines
