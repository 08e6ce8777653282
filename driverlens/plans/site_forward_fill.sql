-- Last non-null value at or before each month, per site and gas.
SELECT site, gas, year, month, date, value,
       last_value(value IGNORE NULLS) OVER (PARTITION BY site, gas ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value_filled
FROM current_gas_series
