-- uses: record_texts
WITH reloads AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY file_name ORDER BY loaded_at, run_id) AS previous_run_id, file_name
    FROM runs WHERE file_name IS NOT NULL
    QUALIFY previous_run_id IS NOT NULL
), bags AS (
    SELECT run_id, text, count(*) AS n FROM record_texts GROUP BY ALL
), sizes AS (
    SELECT r.*,
           (SELECT coalesce(sum(least(a.n, b.n)), 0)::BIGINT FROM bags a JOIN bags b USING (text)
            WHERE a.run_id = r.previous_run_id AND b.run_id = r.run_id) AS unchanged,
           (SELECT count(*) FROM record_texts t WHERE t.run_id = r.run_id) AS size_now,
           (SELECT count(*) FROM record_texts t WHERE t.run_id = r.previous_run_id) AS size_before
    FROM reloads r
)
SELECT run_id, previous_run_id, file_name, unchanged, size_now - unchanged AS added, size_before - unchanged AS removed
FROM sizes
