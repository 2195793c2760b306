-- uses: last_segments
SELECT run_id, ds_id, count(*)::INT AS tag_count FROM last_segments GROUP BY ALL
