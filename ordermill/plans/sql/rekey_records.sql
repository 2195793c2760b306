-- uses: stored_records
WITH people AS (
    SELECT *, row_number() OVER (ORDER BY run_id, ds_id) AS seq,
           coalesce(f['11.zuname'], f['36B.zuname'], f['36E.zuname']) AS surname,
           if(surname IS NULL OR left(surname, 1) IN ('+', '='), 'A', left(surname || ' ', 1)) AS initial,
           if(surname IS NULL, '00', '55') AS sex
    FROM stored_records
)
SELECT run_id, ds_id, seq, prnr AS prnr_old, '19690000' || initial || sex || printf('%03d', seq % 1000) AS prnr_new,
       coalesce(lpad(replace(f['12.gebdat'], ' ', '0'), 8, '0'), '19690000') || initial
           || if(f['11.anrede'] = '1', '05', sex) || printf('%03d', seq % 1000) AS prnr_by_birth
FROM people
