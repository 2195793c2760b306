-- uses: stored_records
WITH measured AS (
    SELECT voat, tag, field, run_id, ds_id,
           CASE WHEN field_type = 'text' THEN length(rtrim(value, ' '))
                WHEN regexp_full_match(value, ' *[0-9]+') THEN value::BIGINT END AS measure
    FROM stored_values JOIN stored_records USING (run_id, ds_id)
    WHERE field <> 'satzart' AND length(value) = width AND rtrim(value, ' ') <> '' AND measure IS NOT NULL
)
SELECT voat, tag, field, extreme,
       (row_number() OVER (PARTITION BY voat, tag, field, extreme
                           ORDER BY if(extreme = 'low', measure, -measure), run_id, ds_id))::INT AS rank_no,
       run_id, ds_id, measure
FROM measured, unnest(['low', 'high']) extremes(extreme)
QUALIFY rank_no <= 3
