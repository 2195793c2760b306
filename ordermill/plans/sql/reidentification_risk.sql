-- uses: stored_records, delivered_orders
WITH people AS (
    SELECT rtrim(left(f['11.zuname'], 30), ' ') AS surname, rtrim(f['11.vorname'], ' ') AS first_name,
           replace(f['12.gebdat'], ' ', '0') AS born, count(DISTINCT (panr, prnr)) AS candidates
    FROM stored_records WHERE surname <> '' GROUP BY ALL
), lines AS (
    SELECT export_id, rtrim(f['11.zunameZUNAME'], ' ') AS surname, rtrim(f['11.vornameVORNAME'], ' ') AS first_name,
           f['12.geburtsdatumBerechtigterGBDTBC'] AS born
    FROM delivered_orders
)
SELECT export_id, count(*) AS orders, count(born) FILTER (WHERE surname <> '') AS with_identity,
       count(*) FILTER (WHERE candidates = 1) AS traced, count(*) FILTER (WHERE candidates > 1) AS ambiguous,
       traced / orders AS traced_share
FROM lines LEFT JOIN people USING (surname, first_name, born)
GROUP BY export_id
