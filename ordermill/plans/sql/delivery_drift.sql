-- uses: delivered_orders, stored_records, all_stored_orders as order_segments, coded_fields
WITH entries AS (
    SELECT * FROM crosswalk QUALIFY row_number() OVER (PARTITION BY export_id, seq ORDER BY entry_id) = 1
), sources AS (
    SELECT run_id, ds_id, panr AS panr_old, prnr AS prnr_old, voat FROM stored_records
    QUALIFY row_number() OVER (PARTITION BY panr, prnr, voat ORDER BY run_id DESC, ds_id DESC) = 1
), delivered AS (
    SELECT export_id, line_no, tag, field, f[tag || '.' || field] AS delivered_value, run_id, ds_id
    FROM entries JOIN sources USING (panr_old, prnr_old, voat) JOIN delivered_orders USING (export_id, seq), target_layout
    WHERE well_formed AND tag <> 'FT' AND NOT is_drawn AND field <> 'zahlbeginnZLBE'
)
SELECT export_id, line_no, tag, field, delivered_value, value AS current_value, run_id, ds_id
FROM delivered LEFT JOIN coded_fields USING (run_id, ds_id, tag, field)
WHERE delivered_value IS DISTINCT FROM value
