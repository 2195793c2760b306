-- uses: last_segments
WITH RECURSIVE shapes AS (
    SELECT tags, count(*) AS n FROM (SELECT list(tag ORDER BY tag) AS tags FROM last_segments GROUP BY run_id, ds_id)
    GROUP BY tags
), grown AS (
    SELECT []::VARCHAR[] AS items, 0::BIGINT AS record_count
    UNION ALL
    SELECT list_append(items, tag), sum(n)::BIGINT
    FROM (SELECT items, n, unnest(tags) AS tag FROM grown JOIN shapes ON list_has_all(tags, items))
    WHERE tag <> 'FT' AND tag > coalesce(items[-1], '')
    GROUP BY items, tag
    HAVING sum(n) * 20 >= (SELECT sum(n) FROM shapes)
)
SELECT array_to_string(items, ',') AS tag_set, len(items)::INT AS set_size, record_count,
       NOT EXISTS (FROM grown larger WHERE len(larger.items) > len(g.items) AND list_has_all(larger.items, g.items))
           AS is_maximal
FROM grown g
WHERE len(items) > 0
