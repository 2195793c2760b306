-- uses: run_orders as order_segments, envelopes
SELECT delivery AS run_id, orders, total, trailer_line FROM envelopes
