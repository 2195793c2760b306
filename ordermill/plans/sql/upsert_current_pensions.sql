-- uses: stored_records, landed_lines as source_lines, line_records
WITH dated AS (
    SELECT *, try_strptime(datum, '%Y%m%d')::DATE AS order_date
    FROM (
        SELECT panr, prnr, run_id, ds_id, voat, f['FT.datum'] AS datum, amount, true AS is_stored FROM stored_records
        UNION ALL
        SELECT panr, prnr, run_id, ds_id, voat, f['FT.datum'], amount, false FROM line_records
    )
    WHERE regexp_full_match(datum, '(19|20)[0-9]{6}') AND order_date IS NOT NULL
)
SELECT panr, prnr, run_id, ds_id, voat, order_date, amount,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY panr, prnr) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM dated
QUALIFY row_number() OVER (PARTITION BY panr, prnr
    ORDER BY order_date DESC, run_id DESC, ds_id DESC, is_stored DESC) = 1
