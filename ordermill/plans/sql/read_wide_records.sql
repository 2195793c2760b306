-- uses: landed_lines as source_lines, line_records
SELECT min([run_id, ds_id])[1] AS run_id, min([run_id, ds_id])[2] AS ds_id, count(*) AS copies, tag_count,
       f['FT.voat'] AS sft__voat, f['FT.panr'] AS sft__panr, f['FT.prnr'] AS sft__prnr,
       f['11.zuname'] AS s11__zuname, f['36B.zuname'] AS s36b__zuname, f['36E.zuname'] AS s36e__zuname,
       f['15.iban'] AS s15__iban, f['61.zlbt'] AS s61__zlbt, f['65.kasse'] AS s65__kasse, f['71.zlbt'] AS s71__zlbt,
       f['ST01.info'] AS sst01__info, f['SO01.vermerk'] AS sso01__vermerk
FROM line_records
GROUP BY f, tag_count
