-- uses: stored_records, carrier_of
-- Stored records with their own or the fallback carrier.
SELECT r.*, own.listed_panr IS NOT NULL AS is_listed, c.*
FROM stored_records r
LEFT JOIN carrier_of own ON own.listed_panr = r.panr
JOIN carrier_of c ON c.listed_panr = coalesce(own.listed_panr, '970')
