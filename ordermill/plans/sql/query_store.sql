-- uses: stored_records
WITH sliced AS (
    SELECT run_id, ds_id, seg_no, tag, map_from_entries(list((field, substr(raw, start_pos + 1, width)))) AS s
    FROM segments JOIN source_layout USING (tag)
    GROUP BY ALL
)
SELECT f['FT.ind'] AS sft__ind, voat AS sft__voat, panr AS sft__panr, prnr AS sft__prnr, f['FT.datum'] AS sft__datum,
       names.s['anrede'] AS s11__anrede, names.s['zuname'] AS s11__zuname, names.s['vorname'] AS s11__vorname,
       names.s['titel'] AS s11__titel, amounts.s['zlbt'] AS s71__zlbt
FROM stored_records
LEFT JOIN (FROM sliced WHERE tag = '11') names USING (run_id, ds_id)
LEFT JOIN (FROM sliced WHERE tag = '71') amounts USING (run_id, ds_id)
WHERE voat IN ('70', '71', '72')
