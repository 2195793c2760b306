-- uses: delivered_orders
WITH entries AS (
    SELECT export_id, seq, count(*) AS n, min(panr_new) AS panr, min(prnr_new) AS prnr, min(voat) AS voat
    FROM crosswalk SEMI JOIN delivery_lines USING (export_id) GROUP BY ALL
), lines AS (
    SELECT export_id, seq, count(*) AS n, min(panr) AS panr, min(prnr) AS prnr, min(voat) AS voat
    FROM delivered_orders SEMI JOIN crosswalk USING (export_id) WHERE seq IS NOT NULL GROUP BY ALL
)
SELECT export_id, seq, coalesce(e.n, 0) AS entry_count, coalesce(l.n, 0) AS line_count,
       CASE WHEN e.n IS NULL THEN 'no_entry'
            WHEN l.n IS NULL THEN 'no_line'
            WHEN e.n > 1 OR l.n > 1 THEN 'repeated'
            WHEN e.panr = l.panr AND e.prnr = l.prnr AND e.voat = l.voat THEN 'agrees'
            ELSE 'differs' END AS outcome
FROM entries e FULL JOIN lines l USING (export_id, seq)
