-- uses: carried_records, regular_records
SELECT carrier_no, short_name, count(*) AS orders, count(*) FILTER (WHERE NOT is_listed) AS fallback_orders,
       count(DISTINCT (panr, prnr)) AS pensions, sum(amount)::BIGINT AS total
FROM carried_records JOIN regular_records USING (run_id, ds_id)
GROUP BY ALL
