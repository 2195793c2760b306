WITH complete AS (
    SELECT *, count(DISTINCT (panr_old, prnr_old)) OVER (PARTITION BY panr_new, prnr_new, export_id) AS in_export
    FROM crosswalk
    WHERE panr_old || prnr_old || panr_new || prnr_new IS NOT NULL
)
SELECT panr_new, prnr_new, count(DISTINCT (panr_old, prnr_old)) AS old_keys, count(DISTINCT export_id) AS exports,
       count(*) AS entries, min(entry_id) AS first_entry_id, max(in_export) > 1 AS within_export
FROM complete
GROUP BY ALL
HAVING old_keys > 1
