-- uses: notes
WITH RECURSIVE pensions AS (
    SELECT DISTINCT panr || prnr AS pension_key FROM stored_records
), links AS (
    SELECT panr || prnr AS a, min(panr || prnr) OVER (PARTITION BY f['15.iban']) AS b
    FROM stored_records
    WHERE NOT contains(f['15.iban'], ' ')
        AND length(f['15.iban']) = (SELECT width FROM source_layout WHERE tag = '15' AND field = 'iban')
    UNION
    SELECT panr || prnr, pension_key FROM notes JOIN pensions ON pension_key = named_panr || named_prnr
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), spread AS (
    SELECT pension_key, pension_key AS label FROM pensions
    UNION
    SELECT b, label FROM spread JOIN both_ways ON a = pension_key WHERE label < b
)
SELECT pension_key, min(label) AS group_key, count(*) OVER (PARTITION BY min(label)) AS group_size
FROM spread
GROUP BY pension_key
