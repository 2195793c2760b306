-- uses: record_texts, windows_1252
WITH symbols AS (
    SELECT run_id, ds_id, unnest(list) AS symbol, generate_subscripts(list, 1) AS place
    FROM (SELECT *, regexp_extract_all(regexp_replace(text, '[\r\n]', ' ', 'g'), '(?s).') AS list FROM record_texts)
), encoded AS (
    SELECT run_id, ds_id, string_agg(coalesce(byte, '3F'), '' ORDER BY place) AS line_hex
    FROM symbols LEFT JOIN windows_1252 USING (symbol)
    GROUP BY ALL
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY ds_id) AS line_no, coalesce(line_hex, '') AS line_hex
FROM record_texts LEFT JOIN encoded USING (run_id, ds_id)
