-- uses: order_facts
-- final_fields with their counters filled in.
SELECT final_fields.* REPLACE (
           CASE keyword WHEN '#laufendeNr' THEN right(printf('%06d', seq), 6)
                        WHEN '#beitragssumme' THEN right(printf('%011d', running_total), 11)
                        ELSE value END AS value)
FROM final_fields JOIN order_facts USING (delivery, seq)
