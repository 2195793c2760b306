-- uses: regular_orders as order_segments, starred_delivery
SELECT * FROM starred_delivery
