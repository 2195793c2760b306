-- uses: stored_records
SELECT panr, prnr, f['11.vorname'] AS vorname, f['11.anrede'] AS anrede,
       CASE WHEN anrede NOT IN ('1', '2') THEN 'repair' WHEN right(prnr, 1) IN ('0', '1') THEN 'test'
            ELSE 'train' END AS row_role
FROM stored_records
WHERE anrede IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panr, prnr ORDER BY run_id DESC, ds_id DESC) = 1
