-- uses: stored_records
WITH payees AS (
    SELECT panr || prnr AS pension, f['12.gebdat'] AS gebdat,
           translate(trim(f['11.zuname'], ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS surname,
           translate(trim(f['11.vorname'], ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS first_name
    FROM stored_records
    WHERE surname IS NOT NULL AND gebdat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY panr, prnr ORDER BY run_id DESC, ds_id DESC) = 1
), pairs AS (
    -- DuckDB counts edits in bytes, so the characters of each pair are first given one byte each.
    SELECT a.pension AS pension_a, b.pension AS pension_b, gebdat, a.surname AS one, b.surname AS other,
           array_to_string(list_sort(list_distinct(regexp_extract_all(one || other, '(?s).'))), '') AS symbols,
           array_to_string(list_transform(range(33, 127), lambda i: chr(i::INT)), '') AS single_bytes
    FROM payees a JOIN payees b USING (gebdat, first_name)
    WHERE a.pension < b.pension AND one <> '' AND other <> '' AND first_name <> ''
        AND regexp_full_match(gebdat, '(19|20)[0-9]{6}') AND try_strptime(gebdat, '%Y%m%d') IS NOT NULL
)
SELECT pension_a, pension_b, gebdat,
       levenshtein(translate(one, symbols, single_bytes), translate(other, symbols, single_bytes))::INT AS edits
FROM pairs
WHERE edits <= 2
