-- uses: line_chain
-- What loading each run of source_lines gives.
SELECT run_id, count(DISTINCT ds_id) AS line_count, count(raw) AS segment_count,
       sum(length(raw))::BIGINT AS char_count, count(fault) AS rejected_lines
FROM line_chain
GROUP BY run_id
