-- uses: stored_records
WITH pseudonyms AS (
    SELECT *, printf('T%013d', row_number() OVER (ORDER BY panr, prnr)) AS pseudonym
    FROM (SELECT panr, prnr FROM stored_records UNION SELECT f['91.panr'], f['91.prnr'] FROM stored_records)
    WHERE panr IS NOT NULL
)
SELECT run_id, ds_id, own.pseudonym AS prnr_new, named.pseudonym AS replaced_prnr_new
FROM stored_records
JOIN pseudonyms own USING (panr, prnr)
LEFT JOIN pseudonyms named ON named.panr = f['91.panr'] AND named.prnr = f['91.prnr']
