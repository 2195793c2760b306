-- uses: landed_lines as source_lines, line_segments
-- A record has as many view rows as the product of its segment counts, and each segment is in an equal share of them.
WITH views AS (
    SELECT view_name, list_distinct(list_append(tags, 'FT')) AS tags
    FROM view_definitions
    WHERE list_has_all((SELECT list(tag) FROM source_layout), tags)
    QUALIFY row_number() OVER (PARTITION BY lower(view_name) ORDER BY view_no) = 1
), held AS (
    SELECT * FROM (
        SELECT run_id, ds_id, seg_no, tag, raw FROM segments
        UNION ALL SELECT run_id, ds_id, seg_no, tag, raw FROM line_segments ANTI JOIN segments USING (run_id)
    )
    QUALIFY tag <> 'FT' OR seg_no = max(seg_no) OVER (PARTITION BY run_id, ds_id, tag)
), per_tag AS (
    SELECT run_id, ds_id, tag, count(DISTINCT seg_no) AS repeats, count(*) AS filled,
           sum(length(substr(raw, start_pos + 1, width))) AS chars
    FROM held JOIN source_layout USING (tag) GROUP BY ALL
), per_record AS (
    SELECT view_name, run_id, product(repeats) AS view_rows, sum(filled / repeats) AS filled, sum(chars / repeats) AS chars
    FROM (SELECT view_name, unnest(tags) AS tag FROM views) JOIN per_tag USING (tag)
    GROUP BY view_name, run_id, ds_id
    HAVING bool_or(tag = 'FT')
)
SELECT view_name, run_id, sum(view_rows)::BIGINT AS view_rows, sum(view_rows * filled)::BIGINT AS filled_values,
       sum(view_rows * chars)::BIGINT AS char_count
FROM per_record GROUP BY view_name, run_id
