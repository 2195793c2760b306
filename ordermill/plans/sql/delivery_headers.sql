-- uses: run_orders as order_segments, envelopes
SELECT delivery AS run_id, dominant_panr, company_no IS NOT NULL AND short_name IS NOT NULL AS sender_complete,
       header_line
FROM envelopes
