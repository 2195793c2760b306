-- uses: stored_records
WITH shapes AS (
    SELECT run_id, ds_id, coalesce(string_agg(tag, ',' ORDER BY tag) FILTER (WHERE tag <> 'FT'), '') AS tag_set
    FROM last_segments GROUP BY ALL
)
SELECT voat, tag_set, count(*) AS record_count, count(DISTINCT run_id) AS run_count,
       count(*) / sum(count(*)) OVER (PARTITION BY voat) AS voat_share,
       min([run_id, ds_id])[1] AS first_run_id, min([run_id, ds_id])[2] AS first_ds_id
FROM shapes JOIN stored_records USING (run_id, ds_id)
GROUP BY voat, tag_set
