-- uses: stored_records
WITH dated AS (
    SELECT panr, prnr, run_id, ds_id, try_strptime(f['FT.datum'], '%Y%m%d')::DATE AS day,
           translate(rtrim(f['15.iban'], ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS iban
    FROM stored_records
    WHERE regexp_full_match(f['FT.datum'], '(19|20)[0-9]{6}') AND day IS NOT NULL AND iban <> ''
        AND length(f['15.iban']) = (SELECT width FROM source_layout WHERE tag = '15' AND field = 'iban')
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY panr, prnr ORDER BY day, run_id, ds_id) AS place,
           place - row_number() OVER (PARTITION BY panr, prnr, iban ORDER BY day, run_id, ds_id) AS island
    FROM dated
)
SELECT panr, prnr, row_number() OVER versions AS version_no, iban, min(day) AS valid_from,
       lead(min(day)) OVER versions AS valid_to, count(*) AS orders
FROM islands
GROUP BY panr, prnr, iban, island
WINDOW versions AS (PARTITION BY panr, prnr ORDER BY min(place))
