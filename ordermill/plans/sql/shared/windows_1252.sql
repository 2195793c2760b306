-- Each byte with its character. The text lists bytes 0x80 to 0x9F, with ? for the unassigned ones.
SELECT printf('%02X', i) AS byte,
       coalesce(CASE WHEN i BETWEEN 128 AND 159
                     THEN nullif(substr('€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ', i - 127, 1), '?') END,
                chr(i::INT)) AS symbol
FROM range(256) t(i)
