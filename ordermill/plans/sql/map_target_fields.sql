-- uses: all_stored_orders as order_segments, mapped_fields
SELECT run_id, ds_id, tag, string_agg(value, '' ORDER BY row_no) AS segment_text FROM mapped_fields GROUP BY ALL
