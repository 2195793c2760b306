-- uses: stored_records
SELECT panr, voat, (row_number() OVER stratum)::INT AS draw_no, count(*) OVER stratum AS stratum_size
FROM stored_records
WINDOW stratum AS (PARTITION BY panr, voat)
QUALIFY draw_no <= 5
