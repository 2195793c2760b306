-- uses: all_stored_orders as order_segments, coded_fields
SELECT run_id, ds_id, tag, field, old_value, value AS new_value FROM coded_fields WHERE is_replaced
