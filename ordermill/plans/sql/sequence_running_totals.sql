-- uses: stored_records
SELECT *, right(printf('%06d', seq), 6) AS seq_text, right(printf('%011d', running_total), 11) AS total_text
FROM (
    SELECT run_id, ds_id, row_number() OVER so_far AS seq, amount, (sum(amount) OVER so_far)::BIGINT AS running_total
    FROM stored_records
    WINDOW so_far AS (ORDER BY run_id, ds_id)
)
