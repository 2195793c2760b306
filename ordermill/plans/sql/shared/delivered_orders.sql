-- uses: delivered_segments
-- The delivered order lines, with all their values in the map f and their readable numbers in n.
WITH shapes AS (
    SELECT export_id, line_no, string_agg(tag, ',' ORDER BY seg_no) AS tag_list,
           NOT bool_or(is_cut) AND arg_max(behind, seg_no) = 'Ÿ' AS well_formed
    FROM delivered_segments GROUP BY ALL
), slices AS (
    SELECT export_id, line_no, tag || '.' || field AS address, substr(raw, start_pos + 1, width) AS value,
           CASE WHEN length(value) = width AND regexp_full_match(value, '[+-]?[0-9]+')
                THEN try_cast(value AS BIGINT) END AS number
    FROM (SELECT export_id, line_no, tag, arg_max(raw, seg_no) AS raw FROM delivered_segments GROUP BY ALL)
    JOIN target_layout USING (tag)
), maps AS (
    SELECT export_id, line_no, map_from_entries(list((address, value))) AS f,
           map_from_entries(list((address, number))) AS n
    FROM slices GROUP BY ALL
)
SELECT *, n['FT.laufendeNummerZL'] AS seq, n['FT.beitragssummeBTSU'] AS running_total,
       n['FT.gesamtlaengeSL']::INT AS stated_length, f['FT.voat'] AS voat, f['FT.panr'] AS panr, f['FT.prnr'] AS prnr,
       replace(coalesce(f['61.zahlbetragZLBT'], f['71.zlbt'], f['72.zlbt'], substr(f['76.temp'], 3, 7)), ' ', '0')
           AS digits,
       CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN digits::BIGINT ELSE 0 END AS amount
FROM delivery_lines JOIN shapes USING (export_id, line_no) JOIN maps USING (export_id, line_no)
