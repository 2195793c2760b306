-- uses: carried_records
SELECT carrier_no, voat, count(*) AS orders, min(amount) AS min_amount, max(amount) AS max_amount
FROM carried_records
WHERE amount > 0
GROUP BY ALL
