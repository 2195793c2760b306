-- uses: last_segments
-- As order_segments: all stored records in one delivery.
SELECT 0 AS delivery, dense_rank() OVER (ORDER BY run_id, ds_id) AS seq, * FROM last_segments
