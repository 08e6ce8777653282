-- Span, months present, calendar gaps and null values of each current series.
SELECT site, gas, min(date) AS first_date, max(date) AS last_date, count(*) AS months,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       (max(year * 12 + month) - min(year * 12 + month) + 1 - count(*)) AS missing_months,
       max(landed_at) AS landed_at
FROM current_gas_series GROUP BY site, gas
