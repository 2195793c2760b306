-- uses: case_orders as order_segments, starred_delivery
WITH entries AS (
    SELECT seq, max(old_value) FILTER (WHERE field = 'panr') AS panr_old,
           max(old_value) FILTER (WHERE field = 'prnr') AS prnr_old, max(value) FILTER (WHERE field = 'panr') AS panr,
           max(value) FILTER (WHERE field = 'prnr') AS prnr, max(value) FILTER (WHERE field = 'voat') AS voat
    FROM final_fields WHERE tag = 'FT' GROUP BY seq
), reported AS (
    SELECT panr, prnr, count(*) AS case_rows
    FROM entries JOIN keyed_cases
        ON case_key = translate(panr_old || prnr_old, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    WHERE contains(upper(dekas), upper(voat))
    GROUP BY ALL
)
SELECT seq, 'ausgang/faelle.txt' AS file_path, panr_old, prnr_old, line_starred, prnr AS review_prnr,
       coalesce(case_rows, 0) AS case_rows
FROM entries JOIN starred_delivery ON line_no = seq LEFT JOIN reported USING (panr, prnr)
