WITH counted AS (
    SELECT tag, field, width, substr(raw, start_pos + 1, width) AS v, count(raw) AS n,
           if(rtrim(v, ' ') = '', NULL, v) AS filled
    FROM source_layout LEFT JOIN segments USING (tag)
    GROUP BY tag, field, width, v
)
SELECT tag, field, sum(n)::BIGINT AS value_count, sum(if(filled IS NULL, n, 0))::BIGINT AS blank_count,
       sum(if(length(v) < width, n, 0))::BIGINT AS cut_count, count(filled) AS distinct_values,
       min(filled) AS min_value, max(filled) AS max_value,
       any_value(filled ORDER BY n DESC, filled) AS top_value, max(n) FILTER (WHERE filled IS NOT NULL) AS top_count,
       max(length(rtrim(filled, ' ')))::INT AS max_length
FROM counted
GROUP BY tag, field
