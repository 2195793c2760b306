-- uses: last_segments
-- Per stored record, each choice of one segment for every tag that the mapping names: one row per chosen segment.
WITH RECURSIVE choices AS (
    SELECT run_id, ds_id, seg_no, dense_rank() OVER (PARTITION BY run_id, ds_id ORDER BY tag) AS step
    FROM segments
    WHERE tag <> 'FT' AND tag IN (SELECT unnest(sources).tag FROM field_mapping)
), grown AS (
    SELECT run_id, ds_id, 0 AS step, [max(seg_no)] AS chosen FROM segments WHERE tag = 'FT' GROUP BY ALL
    UNION ALL
    SELECT g.run_id, g.ds_id, g.step + 1, list_append(chosen, c.seg_no)
    FROM grown g JOIN choices c ON c.run_id = g.run_id AND c.ds_id = g.ds_id AND c.step = g.step + 1
), complete AS (
    SELECT * FROM grown QUALIFY step = max(step) OVER (PARTITION BY run_id, ds_id)
)
SELECT run_id, ds_id, chosen, tag, raw
FROM (SELECT run_id, ds_id, chosen, unnest(chosen) AS seg_no FROM complete) JOIN segments USING (run_id, ds_id, seg_no)
