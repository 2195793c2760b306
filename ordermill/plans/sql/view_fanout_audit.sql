-- uses: combinations, stored_records
WITH view_amounts AS (
    SELECT run_id, ds_id,
           replace(coalesce(f['61.zlbt'], f['71.zlbt'], f['72.zlbt'], substr(f['76.temp'], 3, 7)), ' ', '0') AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN digits::BIGINT ELSE 0 END AS view_amount
    FROM (
        SELECT run_id, ds_id, chosen,
               map_from_entries(list((tag || '.' || field, substr(raw, start_pos + 1, width)))) AS f
        FROM combinations JOIN source_layout USING (tag) GROUP BY ALL
    )
), repeats AS (
    SELECT run_id, ds_id, string_agg(tag, ',' ORDER BY tag) AS repeated_tags
    FROM (SELECT run_id, ds_id, tag FROM segments GROUP BY ALL HAVING count(*) > 1)
    WHERE tag <> 'FT' AND tag IN (SELECT unnest(sources).tag FROM field_mapping)
    GROUP BY ALL
)
SELECT run_id, ds_id, count(*) AS view_rows, repeated_tags, amount, sum(view_amount)::BIGINT AS view_total
FROM view_amounts JOIN repeats USING (run_id, ds_id) JOIN stored_records USING (run_id, ds_id)
GROUP BY ALL
