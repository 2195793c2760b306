-- uses: stored_values, candidates
SELECT run_id, tag, field, count(*) AS record_count, count(*) FILTER (WHERE rtrim(value, ' ') <> '') AS non_blank,
       min(ds_id) AS first_ds_id
FROM stored_values ANTI JOIN candidates USING (tag, field)
WHERE field <> 'satzart'
GROUP BY ALL
