-- uses: landed_lines as source_lines, line_records as stored_records, carried_records
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, carrier_no, count(*) AS orders,
       sum(amount)::BIGINT AS total, max(amount) AS max_amount
FROM carried_records
WHERE sent_at IS NOT NULL
GROUP BY ALL
