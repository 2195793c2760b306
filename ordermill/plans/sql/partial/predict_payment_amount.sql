-- uses: stored_records
SELECT run_id, ds_id, if(right(prnr, 1) IN ('0', '1'), 'test', 'train') AS row_role, amount
FROM stored_records
WHERE amount > 0 AND regexp_full_match(f['61.egpt'], '[0-9]{7}') AND f['61.egpt'] <> '0000000'
