-- uses: stored_records, load_months
SELECT panr, load_month, count(*) AS record_count FROM stored_records JOIN load_months USING (run_id) GROUP BY ALL
