-- uses: stored_records
SELECT *, translate(panr || prnr, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS case_key
FROM stored_records
