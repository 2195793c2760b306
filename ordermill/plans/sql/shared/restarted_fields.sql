-- uses: coded_fields, start_months
-- Coded fields with the payment start recomputed for November 2021.
WITH schedules AS (
    SELECT delivery, seq, map_from_entries(list((tag || '.' || field, value))) AS t FROM coded_fields GROUP BY ALL
), starts AS (
    SELECT delivery, seq, start_month
    FROM schedules JOIN start_months
        ON period = if(t['61.zahlzeitraumZLZR'] IN ('3', '6', '9'), t['61.zahlzeitraumZLZR'], '1')
        AND in_advance = (t['61.zahlterminZLTE'] = '0')
    WHERE base_month = '202111' AND t['FT.voat'] NOT IN ('70', '71', '72') AND t['61.zahlbeginnZLBE'] <> '000000'
)
SELECT coded_fields.* REPLACE (if(field = 'zahlbeginnZLBE', coalesce(start_month, value), value) AS value)
FROM coded_fields LEFT JOIN starts USING (delivery, seq)
