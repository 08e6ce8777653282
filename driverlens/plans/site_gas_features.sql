-- Monthly growth and 12-row trailing mean per site and gas.
SELECT site, gas, year, month, date, value,
       coalesce(value - lag(value) OVER (PARTITION BY site, gas ORDER BY year, month), 0.0) AS growth,
       avg(value) OVER (PARTITION BY site, gas ORDER BY year, month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS value_ma12
FROM current_gas_series
