-- uses: stored_records
SELECT translate(rtrim(f['15.iban'], ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS iban,
       count(*) AS approx_orders, (sum(count(*)) OVER ())::BIGINT AS all_orders
FROM stored_records
WHERE iban <> ''
GROUP BY iban
QUALIFY approx_orders * 500 >= all_orders
