-- uses: landed_lines
WITH timed AS (
    SELECT run_id, ds_id, line, make_timestamp(epoch_us(sent_at)) AS sent,
           sent > lag(sent) OVER (PARTITION BY run_id ORDER BY sent, ds_id) + INTERVAL 30 MINUTE AS opens
    FROM landed_lines WHERE sent_at IS NOT NULL
)
SELECT run_id, min(sent) AS first_sent_at, max(sent) AS last_sent_at, count(*) AS line_count,
       min(ds_id) AS first_ds_id, max(ds_id) AS last_ds_id, sum(length(line))::BIGINT AS char_count
FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY run_id ORDER BY sent, ds_id) AS session_no FROM timed)
GROUP BY run_id, session_no
