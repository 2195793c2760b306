-- Each candidate of each mapping rule, and whether a keyword or n.a. comes before it.
SELECT row_no, target_tag, place, source.tag AS tag, source.field AS field,
       bool_or(source.tag IS NULL) OVER (PARTITION BY row_no ORDER BY place) AS is_blocked
FROM (
    SELECT row_no, tag AS target_tag, unnest(sources) AS source, generate_subscripts(sources, 1) AS place
    FROM field_mapping
)
