-- uses: mapped_fields
-- Each order's generated pension number.
SELECT delivery, seq,
       '19690000' || CASE WHEN initial IS NULL THEN 'A00' WHEN initial IN ('+', '=') THEN 'A55' ELSE initial || '55' END
           || printf('%03d', seq % 1000) AS prnr_new
FROM (
    SELECT delivery, seq, max(left(value, 1)) FILTER (WHERE field = 'zunameZUNAME') AS initial
    FROM mapped_fields GROUP BY ALL
)
