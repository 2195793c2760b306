-- uses: cases
SELECT * FROM cases
