-- uses: stored_values
-- Stored records, with all their values in the map f.
SELECT run_id, ds_id, f, f['FT.voat'] AS voat, f['FT.panr'] AS panr, f['FT.prnr'] AS prnr,
       replace(coalesce(f['61.zlbt'], f['71.zlbt'], f['72.zlbt'], substr(f['76.temp'], 3, 7)), ' ', '0') AS digits,
       CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN digits::BIGINT ELSE 0 END AS amount
FROM (SELECT run_id, ds_id, map_from_entries(list((tag || '.' || field, value))) AS f FROM stored_values GROUP BY ALL)
