-- 12-row trailing mean of each region's anomaly.
SELECT region, year, month, date, temp_anomaly_C,
       avg(temp_anomaly_C) OVER (PARTITION BY region ORDER BY year, month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS temp_ma12
FROM regional_target
