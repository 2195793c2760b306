-- uses: windows_1252
-- The rows of text_lines, which have a unique line_key and a text, with that text's bytes in hexadecimal.
WITH symbols AS (
    SELECT line_key, unnest(list) AS symbol, generate_subscripts(list, 1) AS place
    FROM (SELECT *, regexp_extract_all(regexp_replace(text, '[\r\n]', ' ', 'g'), '(?s).') AS list FROM text_lines)
), encoded AS (
    SELECT line_key, string_agg(coalesce(byte, '3F'), '' ORDER BY place) AS line_hex
    FROM symbols LEFT JOIN windows_1252 USING (symbol)
    GROUP BY ALL
)
SELECT unnest(line_key), coalesce(line_hex, '') AS line_hex FROM text_lines LEFT JOIN encoded USING (line_key)
