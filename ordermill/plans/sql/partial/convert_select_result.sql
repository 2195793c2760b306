-- uses: payment_view_orders as order_segments, test_currency_values as order_values, starred_delivery
SELECT * FROM starred_delivery
