-- uses: order_values, coded_fields
-- As order_facts, but with the amount that the padded target fields show.
WITH shown AS (
    SELECT delivery, seq, map_from_entries(list((tag || '.' || field, value))) AS f FROM coded_fields GROUP BY ALL
), amounts AS (
    SELECT delivery, seq, value AS panr,
           replace(coalesce(f['61.zahlbetragZLBT'], f['71.zlbt'], f['72.zlbt'], substr(f['76.temp'], 3, 7)), ' ', '0')
               AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN digits::BIGINT ELSE 0 END AS amount
    FROM shown JOIN order_values USING (delivery, seq)
    WHERE tag = 'FT' AND field = 'panr'
)
SELECT *, (sum(amount) OVER (PARTITION BY delivery ORDER BY seq))::BIGINT AS running_total FROM amounts
