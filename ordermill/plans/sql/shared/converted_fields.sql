-- uses: restarted_fields, delivery_facts, new_numbers
-- The fields after all steps that draw nothing.
SELECT restarted_fields.* REPLACE (
           CASE WHEN tag = 'FT' AND field = 'prnr' THEN prnr_new
                WHEN tag = 'FT' AND field = 'panr' AND NOT list_contains(panrs, value) THEN listed_panr
                ELSE value END AS value)
FROM restarted_fields JOIN delivery_facts USING (delivery) JOIN new_numbers USING (delivery, seq)
