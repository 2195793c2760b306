-- uses: all_stored_orders as order_segments, mapped_fields as final_fields, order_lines
SELECT run_id, ds_id, line FROM order_lines
