-- uses: delivered_orders
SELECT export_id, line_no, fault, stated, expected
FROM (
    SELECT export_id, line_no, 'length' AS fault, stated_length::BIGINT AS stated,
           length(line) AS expected, NULL AS wrap
    FROM delivered_orders
    UNION ALL
    SELECT export_id, line_no, 'sequence', seq,
           lag(seq, 1, 0) OVER (PARTITION BY export_id ORDER BY line_no) + 1, 1000000
    FROM delivered_orders
    UNION ALL
    SELECT export_id, line_no, 'total', running_total,
           lag(running_total, 1, 0) OVER (PARTITION BY export_id ORDER BY line_no) + amount, 100000000000
    FROM delivered_orders
)
WHERE expected IS NOT NULL AND (stated IS NULL OR coalesce((stated - expected) % wrap, stated - expected) <> 0)
