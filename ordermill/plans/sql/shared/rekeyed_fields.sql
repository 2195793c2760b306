-- uses: new_numbers
-- Mapped fields with nothing changed but the pension number.
SELECT mapped_fields.* REPLACE (if(tag = 'FT' AND field = 'prnr', prnr_new, value) AS value)
FROM mapped_fields JOIN new_numbers USING (delivery, seq)
