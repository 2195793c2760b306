-- uses: cases
-- Test cases with the pension key that their key cell ends with.
SELECT *, replace(panr_prnr_dekas, ' ', '') AS typed,
       CASE WHEN length(typed) >= 17
            THEN translate(right(typed, 17), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') END AS case_key
FROM cases
