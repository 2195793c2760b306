SELECT run_id, min(run_id) OVER same AS original_run_id, count(*) OVER same AS copies, len(content) AS segment_count
FROM (SELECT run_id, list((ds_id, seg_no, tag, raw) ORDER BY ds_id, seg_no) AS content FROM segments GROUP BY run_id)
WINDOW same AS (PARTITION BY content)
QUALIFY copies > 1
