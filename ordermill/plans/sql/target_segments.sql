-- uses: all_stored_orders as order_segments, order_tags, target_layout
SELECT run_id, ds_id, string_agg(tag, ',' ORDER BY tag_place) AS target_tags, (1 + sum(width))::INT AS record_length
FROM order_tags JOIN (SELECT tag, tag_place, sum(width) AS width FROM target_layout GROUP BY ALL) USING (tag)
GROUP BY ALL
