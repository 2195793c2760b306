-- uses: stored_records
-- The stored records whose cessation note names a pension in full.
SELECT *, f['91.panr'] AS named_panr, f['91.prnr'] AS named_prnr
FROM stored_records
WHERE length(named_prnr) = (SELECT width FROM source_layout WHERE tag = '91' AND field = 'prnr')
