-- uses: order_values
-- Each order's source PANR, amount and running total.
SELECT *, (sum(amount) OVER (PARTITION BY delivery ORDER BY seq))::BIGINT AS running_total
FROM (
    SELECT delivery, seq, f['FT.panr'] AS panr,
           replace(coalesce(f['61.zlbt'], f['71.zlbt'], f['72.zlbt'], substr(f['76.temp'], 3, 7)), ' ', '0') AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN digits::BIGINT ELSE 0 END AS amount
    FROM (
        SELECT delivery, seq, map_from_entries(list((tag || '.' || field, value))) AS f FROM order_values GROUP BY ALL
    )
)
