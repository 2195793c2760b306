-- uses: stored_records, record_texts
SELECT run_id, ds_id, panr, prnr, amount, count(*) OVER same AS copies,
       count(DISTINCT run_id) OVER same > 1 AS across_runs, (sum(amount) OVER same - amount)::BIGINT AS excess
FROM stored_records JOIN record_texts USING (run_id, ds_id)
WHERE amount <> 0
WINDOW same AS (PARTITION BY text)
QUALIFY copies > 1 AND row_number() OVER (PARTITION BY text ORDER BY run_id, ds_id) = 1
