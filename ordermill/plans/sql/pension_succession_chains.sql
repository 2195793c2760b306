-- uses: notes
WITH RECURSIVE links AS (
    SELECT panr || prnr AS pension_key, arg_max(named_panr || named_prnr, [run_id, ds_id]) AS predecessor_key
    FROM notes GROUP BY ALL
), walks AS (
    SELECT pension_key, predecessor_key AS reached, [pension_key] AS visited FROM links
    UNION ALL
    SELECT w.pension_key, l.predecessor_key, list_append(visited, reached)
    FROM walks w JOIN links l ON l.pension_key = reached
    WHERE NOT list_contains(visited, reached)
)
SELECT pension_key, predecessor_key, reached AS origin_key, len(visited) AS hops, reached IS NULL AS looped
FROM links LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT pension_key FROM links)) USING (pension_key)
