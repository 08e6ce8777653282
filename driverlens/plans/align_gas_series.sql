-- Each site's three gases side by side per month (full outer alignment).
SELECT site, year, month, make_date(year, month, 1) AS date,
       max(value) FILTER (WHERE gas = 'co2') AS co2_ppm,
       max(value) FILTER (WHERE gas = 'ch4') AS ch4_ppb,
       max(value) FILTER (WHERE gas = 'n2o') AS n2o_ppb
FROM current_gas_series GROUP BY site, year, month
