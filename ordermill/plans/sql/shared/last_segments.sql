-- The last segment of each tag in each stored record.
SELECT run_id, ds_id, tag, arg_max(raw, seg_no) AS raw
FROM segments
SEMI JOIN (SELECT run_id, ds_id FROM segments WHERE tag = 'FT') USING (run_id, ds_id)
GROUP BY ALL
