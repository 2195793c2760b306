-- uses: landed_lines as source_lines, line_chain
SELECT make_timestamp((floor(epoch_us(sent_at) / 7200000000)::BIGINT - back) * 7200000000) AS window_start,
       count(*) AS line_count, count(*) FILTER (WHERE fault = 'unknown_tag') AS unknown_tag,
       count(*) FILTER (WHERE fault = 'truncated') AS truncated, count(fault) / count(*) AS reject_share,
       count(*) >= 20 AND count(fault) * 20 > count(*) AS alert
FROM source_lines LEFT JOIN (FROM line_chain WHERE fault IS NOT NULL) USING (run_id, ds_id), range(3) windows(back)
WHERE sent_at IS NOT NULL
GROUP BY window_start
