-- uses: last_segments
-- As order_segments: each stored run is a delivery.
SELECT run_id AS delivery, dense_rank() OVER (PARTITION BY run_id ORDER BY ds_id) AS seq, * FROM last_segments
