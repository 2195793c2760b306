-- uses: order_values, candidates
-- The target tags that each order's source values switch on.
SELECT DISTINCT delivery, seq, run_id, ds_id, target_tag AS tag
FROM order_values
JOIN (SELECT tag, field, arg_min(target_tag, [place, row_no]) AS target_tag FROM candidates GROUP BY ALL)
    USING (tag, field)
WHERE field <> 'satzart'
