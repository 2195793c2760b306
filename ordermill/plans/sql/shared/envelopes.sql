-- uses: delivery_facts
SELECT *, printf('%03d', delivery_no % 1000) AS number,
       'VOSZRP ' || rpad(coalesce(company_no, ''), 8, ' ') || '99999999040124'
           || rpad(coalesce(short_name, ''), 15, ' ') || 'DBP Rente      ZA11.21   1       ' || number AS header_line,
       printf('NCSZ %08d %08d00000000%13d', orders, orders, total) || repeat(' ', 34) || number AS trailer_line
FROM delivery_facts
