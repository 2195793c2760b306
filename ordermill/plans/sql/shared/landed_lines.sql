-- Each landed line once.
SELECT DISTINCT * FROM record_lines
