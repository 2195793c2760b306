-- uses: notes, carrier_of
SELECT run_id, ds_id, problem, named_panr, named_prnr
FROM (
    SELECT *, 'self' AS problem FROM notes WHERE named_panr = panr AND named_prnr = prnr
    UNION ALL
    SELECT n.*, 'unknown_pension' FROM notes n ANTI JOIN stored_records r ON r.panr = named_panr AND r.prnr = named_prnr
    UNION ALL
    SELECT n.*, 'locked_panr' FROM notes n JOIN carrier_of ON listed_panr = named_panr
    WHERE named_panr <> panr AND list_contains(locked_panrs, named_panr)
    UNION ALL
    SELECT *, 'contested' FROM notes QUALIFY count(DISTINCT (panr, prnr)) OVER (PARTITION BY named_panr, named_prnr) > 1
)
