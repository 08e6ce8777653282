-- Forward then backward fill per site and gas.
SELECT site, gas, year, month, date, value,
       coalesce(
         last_value(value IGNORE NULLS) OVER (PARTITION BY site, gas ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         first_value(value IGNORE NULLS) OVER (PARTITION BY site, gas ORDER BY year, month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
       ) AS value_filled
FROM current_gas_series
