-- uses: stored_records, record_texts
SELECT run_id, ds_id, segment_count, cardinality(f)::INT AS filled_fields,
       voat AS sft__voat, panr AS sft__panr, prnr AS sft__prnr, f['11.zuname'] AS s11__zuname,
       f['12.gebdat'] AS s12__gebdat, f['13.ort'] AS s13__ort, f['38E.ab'] AS s38e__ab, f['15.iban'] AS s15__iban,
       f['61.zlbt'] AS s61__zlbt, f['65.beitrag'] AS s65__beitrag, f['71.zlbt'] AS s71__zlbt,
       f['90.aktz'] AS s90__aktz, f['ST01.info'] AS sst01__info
FROM stored_records JOIN record_texts USING (run_id, ds_id)
