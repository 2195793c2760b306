-- Each stored record as one text.
SELECT run_id, ds_id, string_agg(raw, '' ORDER BY seg_no) AS text, count(*)::INT AS segment_count
FROM segments
GROUP BY ALL
HAVING bool_or(tag = 'FT')
