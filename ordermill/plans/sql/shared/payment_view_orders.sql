-- As order_segments: the rows of v_payments with a payment, sorted by pension.
WITH RECURSIVE view_tags AS (
    SELECT list_sort(list_distinct(list_filter(tags, lambda tag: tag <> 'FT'))) AS tags
    FROM view_definitions WHERE view_name = 'v_payments'
), joined AS (
    SELECT tags, run_id, ds_id, [max(seg_no)] AS chosen, arg_max(raw, seg_no) AS opening
    FROM view_tags, segments WHERE tag = 'FT' GROUP BY ALL
    UNION ALL
    SELECT tags[2:], j.run_id, j.ds_id, list_append(chosen, coalesce(seg_no, 0)), opening
    FROM joined j LEFT JOIN segments s ON s.run_id = j.run_id AND s.ds_id = j.ds_id AND s.tag = tags[1]
    WHERE len(tags) > 0 AND (tags[1] <> '61' OR seg_no IS NOT NULL)
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY opening[4:6], opening[7:20], run_id, ds_id, chosen) AS seq
    FROM joined WHERE len(tags) = 0
)
SELECT 0 AS delivery, seq, run_id, ds_id, tag, raw
FROM (SELECT seq, run_id, ds_id, unnest(chosen) AS seg_no FROM numbered) JOIN segments USING (run_id, ds_id, seg_no)
