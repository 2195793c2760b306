-- uses: stored_records
SELECT run_id, ds_id, f['15.iban'] AS iban_old, rtrim(iban_old, ' ') <> '' AS masked
FROM stored_records
WHERE iban_old IS NOT NULL
