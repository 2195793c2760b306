-- uses: order_values, candidates
-- Per order and rule, the first source value that the rule reaches.
SELECT delivery, seq, row_no, min(place) AS place, arg_min(value, place) AS source_value
FROM order_values JOIN candidates USING (tag, field)
WHERE NOT is_blocked
GROUP BY ALL
