-- Every occurrence of every benchmark window in every document, found by comparing the words themselves.
WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, words[start:start + 12] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start FROM texts WHERE is_item AND len(words) > 0)
), places AS (
    SELECT id, width, unnest(list_transform(range(1, len(words) - width + 2), lambda i: {start: i, phrase: words[i:i + width - 1]}),
                             max_depth := 2)
    FROM texts, (SELECT DISTINCT len(phrase) AS width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS word_no FROM places JOIN windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
