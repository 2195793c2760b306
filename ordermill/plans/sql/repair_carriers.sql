-- uses: carried_records
WITH main AS (
    SELECT any_value(listed_panr) AS main_panr, any_value(panrs) AS main_panrs
    FROM carried_records GROUP BY panr ORDER BY count(*) DESC, panr LIMIT 1
)
SELECT run_id, ds_id, panr AS panr_old, if(list_contains(main_panrs, panr), panr, main_panr) AS panr_new, main_panr,
       panr_old <> panr_new AS changed
FROM stored_records, main
