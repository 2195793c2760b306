-- uses: carried_records
-- As order_segments: each thousand records of a carrier are a delivery.
SELECT [carrier_no, place // 1000 + 1] AS delivery, place % 1000 + 1 AS seq, last_segments.*
FROM (
    SELECT run_id, ds_id, carrier_no, row_number() OVER (PARTITION BY carrier_no ORDER BY run_id, ds_id) - 1 AS place
    FROM carried_records
) JOIN last_segments USING (run_id, ds_id)
