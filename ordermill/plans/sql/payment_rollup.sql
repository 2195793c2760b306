-- uses: carried_records, load_months
WITH levelled AS (
    SELECT level::INT AS detail_level, if(level >= 1, coalesce(sector, 'unknown'), NULL) AS sector,
           if(level >= 2, carrier_no, NULL) AS carrier_no,
           if(level >= 3, coalesce(load_month, 'unknown'), NULL) AS load_month, panr, prnr, amount
    FROM carried_records LEFT JOIN load_months USING (run_id), range(4) levels(level)
)
SELECT concat_ws('/', 'all', sector, carrier_no, load_month) AS group_path, detail_level, sector, carrier_no,
       load_month, count(*) AS orders, count(DISTINCT (panr, prnr)) AS pensions, sum(amount)::BIGINT AS total
FROM levelled
GROUP BY ALL
