-- uses: line_segments
-- The records of source_lines, with all their values in the map f.
WITH last_ones AS (
    SELECT run_id, ds_id, tag, arg_max(raw, seg_no) AS raw FROM line_segments GROUP BY ALL
), maps AS (
    SELECT run_id, ds_id, count(DISTINCT tag)::INT AS tag_count,
           map_from_entries(list((tag || '.' || field, substr(raw, start_pos + 1, width)) ORDER BY tag, field)) AS f
    FROM last_ones JOIN source_layout USING (tag)
    GROUP BY ALL
)
SELECT *, f['FT.voat'] AS voat, f['FT.panr'] AS panr, f['FT.prnr'] AS prnr,
       replace(coalesce(f['61.zlbt'], f['71.zlbt'], f['72.zlbt'], substr(f['76.temp'], 3, 7)), ' ', '0') AS digits,
       CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN digits::BIGINT ELSE 0 END AS amount
FROM source_lines JOIN maps USING (run_id, ds_id)
