-- uses: stored_records
WITH dates AS (
    SELECT export_id, arg_min(substr(line, 24, 6), line_no) AS stated,
           CASE WHEN regexp_full_match(stated, '[0-9]{6}')
                THEN try_strptime(left(stated, 4) || '20' || right(stated, 2), '%d%m%Y')::DATE END AS export_date
    FROM delivery_lines WHERE line LIKE 'VOSZ%' GROUP BY export_id
), loaded AS (
    SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_date FROM stored_records JOIN runs USING (run_id)
)
SELECT entry_id, export_id, export_date, run_id, ds_id, amount
FROM crosswalk
LEFT JOIN dates USING (export_id)
LEFT JOIN loaded ON panr = panr_old AND prnr = prnr_old AND load_date <= export_date
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC, run_id DESC, ds_id DESC) = 1
