-- uses: delivered_orders
WITH ends AS (
    SELECT export_id, arg_min(line, line_no) AS head, arg_max(line, line_no) AS tail,
           count(*) FILTER (WHERE line LIKE 'VOSZ%') = 1 AND head LIKE 'VOSZ%' AND length(head) = 80 AS header_ok,
           count(*) FILTER (WHERE line LIKE 'NCSZ%') = 1 AND tail LIKE 'NCSZ%' AND length(tail) = 80 AS trailer_ok
    FROM delivery_lines GROUP BY export_id
), counted AS (
    SELECT export_id, header_ok, trailer_ok, tail, count(amount) AS orders, coalesce(sum(amount), 0)::BIGINT AS total,
           count(*) FILTER (WHERE NOT well_formed) AS malformed
    FROM ends LEFT JOIN delivered_orders USING (export_id) GROUP BY ALL
)
SELECT * EXCLUDE (tail),
       CASE WHEN trailer_ok AND regexp_full_match(tail[15:22], ' *-?[0-9]+')
           THEN tail[15:22]::BIGINT END AS stated_orders,
       CASE WHEN trailer_ok AND regexp_full_match(tail[31:43], ' *-?[0-9]+')
           THEN tail[31:43]::BIGINT END AS stated_total,
       coalesce(header_ok AND trailer_ok AND malformed = 0 AND stated_orders = orders AND stated_total = total, false)
           AS accepted
FROM counted
