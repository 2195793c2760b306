-- uses: line_chain
SELECT * FROM line_chain WHERE raw IS NOT NULL
