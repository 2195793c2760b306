-- The first payment month for each base month of 2021, period and timing.
SELECT strftime(b, '%Y%m') AS base_month, period, in_advance,
       CASE WHEN period = '1' THEN strftime(d, '%Y%m')
            WHEN period = '3' AND month(d) BETWEEN 2 AND 4 THEN year(d) || '04'
            WHEN period = '3' AND month(b) <= 7 THEN year(d) || '07'
            WHEN period = '3' AND month(d) <= 10 THEN year(d) || '10'
            WHEN period <> '3' AND month(d) BETWEEN 2 AND 7 THEN year(d) || '07'
            WHEN period = '9' THEN (year(d) + 1) || '07'
            ELSE (year(d) + 1) || '01' END AS start_month
FROM (
    SELECT period, in_advance, make_date(2021, m, 1) AS b, if(in_advance, b, b - INTERVAL 1 MONTH) AS d
    FROM range(1, 13) months(m), unnest(['1', '3', '6', '9']) periods(period), unnest([true, false]) timings(in_advance)
)
