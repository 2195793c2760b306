-- uses: stored_records
WITH RECURSIVE pseudonyms AS (
    SELECT translate(panr || prnr, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS pension,
           printf('T%013d', min(number)) AS pseudonym
    FROM (
        SELECT *, row_number() OVER (ORDER BY panr, prnr) AS number
        FROM (SELECT panr, prnr FROM stored_records UNION SELECT f['91.panr'], f['91.prnr'] FROM stored_records)
        WHERE panr IS NOT NULL
    )
    WHERE length(prnr) = 14 AND trim(prnr, ' ') <> ''
    GROUP BY ALL
), widths AS (
    SELECT tag, sum(width)::INT AS width FROM field_mapping GROUP BY tag
), chain AS (
    SELECT export_id, line_no, 0 AS place, 'FT' AS tag, line AS remainder FROM outbox_lines
    UNION ALL
    SELECT export_id, line_no, place + 1, substr(remainder, width + 1, 2), substr(remainder, width + 1)
    FROM chain JOIN widths USING (tag)
), pieces AS (
    SELECT *, coalesce(left(remainder, width), remainder) AS raw,
           translate(raw[17:33], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS named
    FROM chain LEFT JOIN widths USING (tag)
)
SELECT export_id, line_no, string_agg(coalesce(raw[:19] || pseudonym || raw[34:], raw), '' ORDER BY place) AS line,
       count(pseudonym) AS masked_notes,
       left(line, 4) NOT IN ('VOSZ', 'NCSZ') AND arg_max(raw, place) <> 'Ÿ' AS needs_review
FROM pieces LEFT JOIN pseudonyms ON pension = if(tag = '91', named, NULL)
GROUP BY export_id, line_no
