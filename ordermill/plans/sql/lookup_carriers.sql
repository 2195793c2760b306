-- uses: carried_records
SELECT run_id, ds_id, panr, is_listed, carrier_no, company_no, short_name, array_to_string(panrs, ',') AS panr_list
FROM carried_records
