-- The carrier of each listed PANR.
SELECT *
FROM (SELECT unnest(panrs) AS listed_panr, * FROM carriers)
WHERE listed_panr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listed_panr ORDER BY carrier_no DESC) = 1
