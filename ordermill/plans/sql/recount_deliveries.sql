-- uses: delivered_orders
WITH counted AS (
    SELECT export_id, line_no, line AS old, amount IS NOT NULL AS is_order, count(amount) OVER above AS orders,
           coalesce(sum(amount) OVER above, 0)::BIGINT AS total
    FROM delivery_lines LEFT JOIN delivered_orders USING (export_id, line_no, line)
    WINDOW above AS (PARTITION BY export_id ORDER BY line_no)
)
SELECT export_id, line_no,
       CASE WHEN is_order AND length(old) >= 55
            THEN old[:11] || right(printf('%06d', orders), 6) || right(printf('%011d', total), 11)
                 || right(printf('%04d', length(old)), 4) || old[33:]
            WHEN old LIKE 'NCSZ%' AND length(old) >= 43
            THEN printf('NCSZ %08d %08d00000000%13d', orders, orders, total) || old[44:]
            ELSE old END AS line,
       line <> old AS changed
FROM counted
