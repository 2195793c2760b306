WITH slices AS (
    SELECT *, substr(raw, start_pos + 1, width) AS v, rtrim(v, ' ') AS trimmed
    FROM segments JOIN source_layout USING (tag)
)
SELECT run_id, ds_id, seg_no, field, tag,
       CASE WHEN length(v) < width THEN 'cut'
            WHEN trimmed = '' THEN NULL
            WHEN field_type = 'digits' AND NOT regexp_full_match(v, ' *[0-9]+') THEN 'digits'
            WHEN field_type = 'date' AND NOT regexp_full_match(v, '[0-9]{4}0000')
                 AND NOT (regexp_full_match(v, '(19|20)[0-9]{6}') AND try_strptime(v, '%Y%m%d') IS NOT NULL) THEN 'date'
            WHEN field_type = 'month' AND v <> '000000'
                 AND NOT (regexp_full_match(v, '(19|20)[0-9]{4}') AND right(v, 2) BETWEEN '01' AND '12') THEN 'month'
            WHEN tag <> '15' OR field <> 'iban' THEN NULL
            WHEN NOT regexp_full_match(trimmed, '[A-Z]{2}[0-9]{2}[A-Z0-9]+') THEN 'iban'
            WHEN list_reduce(
                     list_transform(regexp_extract_all(substr(trimmed, 5) || left(trimmed, 4), '.'),
                                    lambda c: strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', c) - 1),
                     lambda a, b: (a::VARCHAR || b::VARCHAR)::BIGINT % 97) <> 1 THEN 'iban'
       END AS reason,
       v AS field_value
FROM slices
WHERE reason IS NOT NULL
