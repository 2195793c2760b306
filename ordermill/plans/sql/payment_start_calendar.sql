-- uses: stored_records, start_months
SELECT base_month, period AS zlzr, start_month, count(*) AS orders, sum(amount)::BIGINT AS total
FROM stored_records JOIN start_months
    ON period = if(f['61.zlzr'] IN ('3', '6', '9'), f['61.zlzr'], '1') AND in_advance = (f['61.zlte'] IN ('0', ' ', ''))
WHERE NOT regexp_full_match(f['61.zlbe'], '[0 ]*') AND voat NOT IN ('70', '71', '72')
GROUP BY ALL
