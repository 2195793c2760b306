-- uses: last_segments
SELECT run_id, ds_id, party, bool_or(is_town) AS has_town, bool_or(NOT is_town) AS has_street
FROM last_segments
JOIN (
    VALUES ('13', 'payee', true), ('38B', 'payee', true), ('38E', 'payee', true), ('14', 'payee', false),
           ('B7', 'beneficiary', true), ('B8', 'beneficiary', false), ('M7', 'notice', true), ('M8', 'notice', false)
) parties(tag, party, is_town) USING (tag)
GROUP BY ALL
