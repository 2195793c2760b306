-- uses: order_facts
-- As delivery_facts, for carrier_orders.
SELECT delivery, carrier_no, delivery[2] AS delivery_no, company_no, short_name,
       count(*) AS orders, sum(amount)::BIGINT AS total
FROM order_facts JOIN carriers ON carrier_no = delivery[1]
GROUP BY ALL
