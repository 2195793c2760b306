-- uses: order_facts, carrier_of
-- Per delivery: its counts, its main PANR and that PANR's carrier.
WITH dominant AS (
    SELECT delivery, first(panr ORDER BY n DESC, panr) AS dominant_panr, sum(n)::BIGINT AS orders,
           sum(amount)::BIGINT AS total
    FROM (SELECT delivery, panr, count(*) AS n, sum(amount) AS amount FROM order_facts GROUP BY ALL)
    GROUP BY ALL
)
SELECT dominant.*, c.*, 1 AS delivery_no
FROM dominant
LEFT JOIN carrier_of own ON own.listed_panr = dominant_panr
JOIN carrier_of c ON c.listed_panr = coalesce(own.listed_panr, '970')
